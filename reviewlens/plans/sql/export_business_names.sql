SELECT business_id, name FROM business
