SELECT condition_code, condition AS condition_text
FROM silver_observations
QUALIFY row_number() OVER (PARTITION BY condition_code ORDER BY last_updated_epoch DESC, condition) = 1
