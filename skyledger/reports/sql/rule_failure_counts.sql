WITH checked AS (
    SELECT make_timestamp(epoch_us(ingestion_timestamp))::DATE AS ingestion_date,
        count(*) OVER (PARTITION BY ingestion_date) AS day_rows,
        broken, if(len(broken) > 0, to_json(c), NULL) AS fields
    FROM (${checked_bronze}) c
)
SELECT ingestion_date, rule_name,
    count(*) FILTER ((fields ->> rule_name) IS NULL) AS null_rows,
    count(fields ->> rule_name) AS out_of_range_rows,
    count(*) FILTER (len(broken) = 1) AS only_cause_rows,
    count(*) / any_value(day_rows) AS failure_share
FROM (SELECT *, unnest(broken) AS rule_name FROM checked)
GROUP BY ALL
