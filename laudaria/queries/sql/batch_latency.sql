SELECT
    dt_processamento,
    count(*) AS total,
    count(*) FILTER (processamento_sucesso) AS sucessos,
    avg(tempo_processamento_s) FILTER (processamento_sucesso) AS tempo_medio_s
FROM processed_reports
GROUP BY ALL
