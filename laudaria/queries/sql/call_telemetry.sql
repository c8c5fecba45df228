SELECT
    id_chamada,
    modelo,
    sucesso,
    tempo_s AS tempo_processamento_s,
    CASE WHEN sucesso THEN length(resposta)::INTEGER END AS tamanho_resposta,
    CASE WHEN NOT sucesso AND erro_tipo IS NULL AND span IS NOT NULL
        THEN resposta END AS resposta_bruta
FROM judged_calls
