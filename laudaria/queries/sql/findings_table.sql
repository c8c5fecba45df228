SELECT *
FROM stored_findings
