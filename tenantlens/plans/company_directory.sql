-- Company ids and names as stored.
SELECT id AS company_id, name AS company_name FROM companies
