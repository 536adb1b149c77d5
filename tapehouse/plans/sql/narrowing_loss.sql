WITH offered AS (
    UNPIVOT (
        SELECT 'bar' AS kind, * FROM bar_records
        UNION ALL BY NAME SELECT 'tick' AS kind, * FROM tick_records
    ) ON COLUMNS('volume|turnover|interest|price|limit|pre_close')
    INTO NAME measure_name VALUE amount
),
errors AS (
    SELECT *, abs(amount - try_cast(amount AS FLOAT)::DOUBLE) AS loss
    FROM offered WHERE isfinite(amount) AND abs(amount) <= 3e38
)
SELECT kind, coalesce(exchange, '') AS exchange, measure_name, count(*) AS value_count,
    count(*) FILTER (loss > 0) AS changed_count, max(loss) AS max_error,
    max(if(amount = 0, 0, loss / abs(amount))) AS max_relative_error
FROM errors GROUP BY 1, 2, 3
