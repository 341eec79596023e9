WITH parts AS (
  SELECT *, [g.name FOR g IN grades] AS names,
         [g.cutoff FOR g IN grades IF g.cutoff IS NOT NULL] AS cutoffs
  FROM {{listed_standards}}
), checked AS (
  SELECT context_type, context_id, entry_no, standard_id,
         list_where(
           ['no_grades', 'unnamed_grade', 'repeated_grade', 'missing_cutoff', 'not_falling',
            'above_one', 'not_down_to_zero'],
           [len(grades) = 0, list_count(names) < len(names),
            len(list_distinct([[n] FOR n IN names])) < len(names), len(cutoffs) < len(grades),
            len([i FOR i IN range(1, len(cutoffs)) IF cutoffs[i] <= cutoffs[i + 1]]) > 0,
            (list_max(cutoffs) > 1) IS TRUE, (list_min(cutoffs) <> 0) IS TRUE]
         ) AS defects
  FROM parts
)
SELECT * FROM checked WHERE len(defects) > 0
