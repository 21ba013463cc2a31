-- CRM customers with custom fields as a map, linked to application companies.
SELECT c.id, c.name, c.address, c.telNo, c.webUrl, c.employee, c.closingMonth, c.createdAt, c.updatedAt, c.capital,
       c.ownerRole, coalesce(map_from_entries(list_transform(
        list_filter(list_filter(c.customerCustoms, lambda z: z.name IS NOT NULL),
                    lambda x, i: NOT list_contains(list_transform(list_filter(c.customerCustoms, lambda z: z.name IS NOT NULL)[i + 1:], lambda y: y.name), x.name)),
        lambda x: struct_pack(key := x.name, value := coalesce(CASE WHEN x.value <> '' THEN x.value END, CASE WHEN x.text <> '' THEN x.text END,
                 CASE WHEN x.number <> 0 THEN CAST(x.number AS VARCHAR) END,
                 CASE WHEN x.decimalNumber <> 0 THEN CAST(x.decimalNumber AS VARCHAR) END,
                 CASE WHEN x.selectedValue <> '' THEN x.selectedValue END, '')))), MAP {}::MAP(VARCHAR, VARCHAR)) AS custom_fields,
       m.company_name AS linked_company_name, co.id AS linked_company_id
FROM crm_customers c
LEFT JOIN crm_id_map m ON m.customer_id = c.id
LEFT JOIN companies co ON co.name = m.company_name
