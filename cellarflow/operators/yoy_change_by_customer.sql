WITH dated AS (
  SELECT *, date_diff('month', CAST(date_trunc('month', delivery_date) AS DATE), CAST(date_trunc('month', {as_of}) AS DATE)) AS age FROM managed
)
SELECT product_family, size, customer_name,
       coalesce(sum(cases_sold) FILTER (WHERE age BETWEEN 1 AND 3), 0e0) AS recent,
       coalesce(sum(cases_sold) FILTER (WHERE age BETWEEN 13 AND 15), 0e0) AS prior,
       coalesce(sum(cases_sold) FILTER (WHERE age BETWEEN 1 AND 3), 0e0) - coalesce(sum(cases_sold) FILTER (WHERE age BETWEEN 13 AND 15), 0e0) AS change
FROM dated WHERE age BETWEEN 1 AND 3 OR age BETWEEN 13 AND 15
GROUP BY product_family, size, customer_name
