WITH RECURSIVE held AS (
    SELECT application_id, customer_id FROM loan_applications WHERE customer_id <> ''
    UNION
    SELECT application_id, customer_id FROM application_updates WHERE customer_id <> ''
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM held a JOIN held b USING (application_id)
    WHERE application_id <> '' AND a.customer_id <> b.customer_id
),
reached (customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM held
    UNION
    SELECT other, origin FROM reached JOIN links ON one = customer_id WHERE origin < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY customer_id)
