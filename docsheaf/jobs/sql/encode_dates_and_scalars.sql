SELECT company_id, epoch_ms(founded) AS founded_ms, strftime(founded, '%Y-%m-%d') AS founded_iso,
    (micros - (micros % 1000 + 1000) % 1000) // 1000 AS audited_ms,
    replace(strftime(epoch_ms(audited_ms), '%Y-%m-%dT%H:%M:%S.%gZ'), '.000', '') AS audited_iso,
    to_base64(logo) AS logo_base64, revenue::VARCHAR AS revenue_text,
    regexp_replace(short_code, '^[\x00- ]+|[\x00- ]+$', '', 'g') AS code
FROM (SELECT *, epoch_us(audited_at) AS micros FROM companies)
