SELECT dept FROM hiring_requests WHERE dept IS NOT NULL
UNION
SELECT dept FROM department_lists WHERE list_name = 'extra'
