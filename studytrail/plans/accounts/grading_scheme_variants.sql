SELECT * EXCLUDE (grades), len(grades)::INT AS n_grades,
       count(*) OVER (PARTITION BY grades) AS copies,
       min(standard_id) OVER (PARTITION BY grades) AS first_standard_id
FROM (SELECT * REPLACE (list_sort(list_distinct(grades)) AS grades) FROM {{listed_standards}})
