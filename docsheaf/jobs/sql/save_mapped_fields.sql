SELECT company_id::VARCHAR AS doc_id, '123' AS parent_id, address.city AS routing,
    audited_at AS stamped_at,
    {
        company_name: company_name,
        address: {postcode: address.postcode, floors: address.floors},
        employees: [
            if(e IS NULL, NULL, {full_name: e.full_name, skills: e.skills}) FOR e IN employees
        ]
    } AS doc
FROM companies
WHERE address IS NOT NULL
