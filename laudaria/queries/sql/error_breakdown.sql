SELECT erro_processamento, count(*) AS quantidade
FROM processed_reports
WHERE NOT processamento_sucesso
GROUP BY ALL
