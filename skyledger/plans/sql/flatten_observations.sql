FROM (${flat_bronze})
