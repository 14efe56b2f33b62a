SELECT * EXCLUDE (dni, o3) FROM (${parsed_payloads})
