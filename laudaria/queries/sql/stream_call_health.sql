SELECT
    modelo,
    to_timestamp(floor(epoch(dt_chamada) / 3600) * 3600) AS hora,
    count(*) AS chamadas,
    count(*) FILTER (sucesso) AS sucessos,
    count(erro_tipo) AS excecoes,
    avg(tempo_s) AS tempo_medio_s,
    max(tempo_s) AS tempo_maximo_s
FROM judged_calls
GROUP BY ALL
