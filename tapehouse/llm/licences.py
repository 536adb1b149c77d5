"""Detect known licences by hashing normalised text.

Normalisation follows the SPDX matching guidelines: it ignores case, whitespace, punctuation, list
markers, copyright lines and equivalent spellings. Any other difference, even a single word, changes
the digest, so a modified licence never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapehouse.llm.frames import bind, clean_text, select_texts
from tapehouse.llm.licence_texts import load_builtin_licences
from tapehouse.operators.keyed import LookupTable

_COPYRIGHT_LINE_PATTERN = (
    r"^[^\pL\pN]*?(copyright:?\s*(\(c\)|©|\d{4}|[\[<]y)|©|\(c\)\s*\d{4})"
)
# A list marker starts a line or, in an inline list, a sentence.
_LIST_MARKER_PATTERN = r"(^[^\pL\pN]*|[.:;]\s+\(?)(\d{1,2}|[a-z]|[ivx]{2,4})[.)](\s|$)"
# Removing this separator stops a line-wrapped version number from being read as a list marker.
_VERSION_SEPARATOR_PATTERN = r"v(ersion|\.)[^\pL\pN]++(?=\d)"
# Maps spelling variants to their standard form, after whitespace and punctuation are removed.
_EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyrightowner": "copyrightholder",
    "favour": "favor",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "programme": "program",
    "recognis": "recogniz",
    "whilst": "while",
}


def scan_licences(docs: DataFrame, licences: DataFrame | None = None) -> DataFrame:
    """Match each document's full text, paragraphs and lines against known licences.

    ``licences`` has a ``licence`` name and a ``text`` for each known variant, and defaults to the
    built-in licences. Returns one row per ``doc_id`` with the ``digest`` of its normalised text,
    the sorted ``licences`` found, and ``is_licence``, which is true if the full text matches. Null
    and empty texts never match. A text registered under several names returns all of them. Rows
    with the same id, including null, are aggregated and report their minimum digest.
    """
    licences = (
        load_builtin_licences(docs.sparkSession) if licences is None else licences
    )
    normalised = licences.select(
        "licence", _canonical_parts(clean_text())[0].alias("form")
    )
    licence_digests = (
        normalised.filter("form != ''").select(_digest("form"), "licence").distinct()
    )

    doc_parts = select_texts(docs).select(
        "doc_id", F.posexplode(_canonical_parts(F.col("text"))).alias("part", "form")
    )
    is_full_text = F.col("part") == 0
    is_match = F.col("licence").isNotNull()
    return (
        LookupTable(licence_digests, ["digest"])
        .attach(doc_parts.select("doc_id", "part", _digest("form")), "left")
        .filter(is_full_text | is_match)
        .groupBy("doc_id")
        .agg(
            F.min(F.when(is_full_text, F.col("digest"))).alias("digest"),
            F.sort_array(F.collect_set("licence")).alias("licences"),
            F.bool_or(is_full_text & is_match).alias("is_licence"),
        )
    )


def _digest(col_name: str) -> Column:
    return F.sha2(col_name, 256).alias("digest")


def _canonical_parts(text: Column) -> Column:
    """Return the distinct normalised forms of the full text (first), its paragraphs and lines."""

    def normalise_line(line: Column) -> Column:
        stripped = F.regexp_replace(line, rf"{_LIST_MARKER_PATTERN}|[^\pL\pN]+", "")
        return F.when(~line.rlike(_COPYRIGHT_LINE_PATTERN), stripped)

    text = F.replace(F.lower(text), F.lit("&"), F.lit("and"))
    text = F.regexp_replace(text, _VERSION_SEPARATOR_PATTERN, "v$1")
    lines = F.array_join(F.transform(F.split(text, "\n"), normalise_line), "\n")
    for variant, standard in _EQUIVALENT_SPELLINGS.items():
        lines = F.replace(lines, F.lit(variant), F.lit(standard))

    def normalise_block(block: Column) -> Column:
        # "All rights reserved" belongs to the preceding copyright line, unless it is the only text.
        return bind(
            F.replace(block, F.lit("\n")),
            lambda joined: _strip_prefix(joined, "allrightsreserved"),
        )

    def split_into_parts(lines: Column) -> Column:
        blocks = F.array_distinct(F.array_prepend(F.split(lines, "\n\n"), lines))
        return F.array_union(F.transform(blocks, normalise_block), F.split(lines, "\n"))

    return bind(lines, split_into_parts)


def _strip_prefix(text: Column, prefix: str) -> Column:
    should_strip = text.startswith(prefix) & (text != prefix)
    return F.when(should_strip, F.substr(text, F.lit(len(prefix) + 1))).otherwise(text)
