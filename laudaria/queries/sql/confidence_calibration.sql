SELECT
    modelo_llm,
    CASE WHEN confianca_media < 0.7 THEN 'baixa' WHEN confianca_media > 0.85 THEN 'alta'
        ELSE 'media' END AS faixa,
    count(*) AS pares,
    count(*) FILTER (birads IS DISTINCT FROM birads_medico) AS erros,
    erros / pares AS taxa_erro
FROM labelled_results
GROUP BY modelo_llm, faixa
