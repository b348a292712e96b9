SELECT company_id, len([e FOR e IN staff IF e IS NOT NULL])::INTEGER AS n_employees,
    list_sum([e.salary FOR e IN staff])::BIGINT AS payroll,
    [
        {'position': (i - 1)::INTEGER, full_name: staff[i].full_name, salary: staff[i].salary}
        FOR i IN generate_series(1, len(staff))
        IF staff[i].salary >= 100000 AND list_contains(staff[i].skills, 'design')
    ] AS matching
FROM (SELECT company_id, coalesce(employees, []) AS staff FROM companies)
