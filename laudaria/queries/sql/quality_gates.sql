SELECT
    *,
    coalesce(taxa_sucesso_pct > 95, false) AS sucesso_ok,
    coalesce(round(confianca_media, 12) > 0.85, false) AS confianca_ok,
    sucesso_ok AND confianca_ok AS aprovado
FROM (
    SELECT
        100 * count(*) FILTER (processamento_sucesso) / nullif(count(*), 0) AS taxa_sucesso_pct,
        avg(confianca_media) AS confianca_media
    FROM lifted_results
)
