WITH company AS (
    SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS small, upper(small) AS capital FROM companies
)
SELECT company_id, translate(company_name, small, capital) AS company_name,
    if(address IS NULL, NULL, {
        city: translate(address.city, small, capital),
        postcode: left(address.postcode, 2),
        floors: address.floors
    }) AS address,
    [
        if(e IS NULL, NULL, {
            full_name: translate(e.full_name, small, capital),
            salary: e.salary - (e.salary % 10000 + 10000) % 10000,
            skills: [translate(skill, small, capital) FOR skill IN e.skills]
        })
        FOR e IN employees
    ] AS employees
FROM company
