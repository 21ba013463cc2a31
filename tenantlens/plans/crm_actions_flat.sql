-- CRM actions with references, invitees and the linked deal's customer and company.
WITH d AS (
    SELECT * FROM crm_deals
    QUALIFY CAST(updatedAt AS TIMESTAMPTZ) = max(CAST(updatedAt AS TIMESTAMPTZ)) OVER (PARTITION BY id)
), d1 AS (SELECT DISTINCT * FROM d
), flat AS (
    SELECT d.id, d.name, d.dealCode, d.amount, d.closingLeadtime, d.fromEmail, d.memo, d.createdAt, d.updatedAt,
           d.reason, d.totalCost, d.totalProfit, d.expectedContractDate, d.dealType.name AS deal_type,
           d.customer.id AS customer_id, d.customer.name AS customer_name, d.phase.name AS phase,
           coalesce(array_to_string(list_transform(d.phaseStayDays, lambda x: x.name || ' (' || CAST(x.stayDays AS VARCHAR) || ' days)'), ', '), '') AS phase_stay,
           d.product.name AS product, d.probability.name AS probability, d.channel.name AS channel,
           d."user".name AS "user", coalesce(map_from_entries(list_transform(
        list_filter(list_filter(d.dealCustoms, lambda z: z.name IS NOT NULL),
                    lambda x, i: NOT list_contains(list_transform(list_filter(d.dealCustoms, lambda z: z.name IS NOT NULL)[i + 1:], lambda y: y.name), x.name)),
        lambda x: struct_pack(key := x.name, value := coalesce(CASE WHEN x.value <> '' THEN x.value END, CASE WHEN x.text <> '' THEN x.text END,
                 CASE WHEN x.number <> 0 THEN CAST(x.number AS VARCHAR) END,
                 CASE WHEN x.decimalNumber <> 0 THEN CAST(x.decimalNumber AS VARCHAR) END,
                 CASE WHEN x.selectedValue <> '' THEN x.selectedValue END, '')))), MAP {}::MAP(VARCHAR, VARCHAR)) AS custom_fields
    FROM d1 d
), deals_flat AS (
    SELECT flat.*, m.company_name AS linked_company_name, co.id AS linked_company_id
    FROM flat
    LEFT JOIN crm_id_map m ON m.customer_id = flat.customer_id
    LEFT JOIN companies co ON co.name = m.company_name
)
SELECT a.id, a.startDatetime, a.createdAt, a.updatedAt, a.endDatetime, a.active, a.syncCalendar, a.preNote, a.result,
       a.extraResult, a.pattern.id AS pattern_id, a.pattern.name AS pattern_name, a.deal.id AS deal_id,
       a.deal.name AS deal_name, a.purpose.id AS purpose_id, a.purpose.name AS purpose_name,
       a.creator.id AS creator_id, a.creator.name AS creator_name,
       coalesce(array_to_string(list_transform(a.invitees, lambda x: x.name), ', '), '') AS invitees,
       df.customer_id, df.customer_name, df.linked_company_name, df.linked_company_id
FROM crm_actions a LEFT JOIN deals_flat df ON df.id = a.deal.id
