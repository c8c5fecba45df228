-- The reports, each marked if its text is null or only Unicode white space.
SELECT
    *,
    regexp_full_match(coalesce(ds_laudo_medico, ''), '[\pZ\t-\r\x{85}]*') AS blank
FROM reports
