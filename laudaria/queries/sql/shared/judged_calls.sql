-- Each distinct call with its error or its document, and that document's key fields.
SELECT
    * EXCLUDE (category, density),
    erro IS NULL AS sucesso,
    CASE WHEN json_type(category) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN regexp_replace(category ->> '$', '^4[ABC]$', '4') END AS birads,
    CASE WHEN json_type(density) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN density ->> '$' END AS acr,
    CASE WHEN document IS NOT NULL
        THEN coalesce(json_array_length(document, '$.descricao_achados'), 0)::INTEGER
    END AS num_achados
FROM (
    SELECT
        *,
        CASE WHEN erro IS NULL THEN span END::JSON AS document,
        document -> '$.categorias_diagnosticas_conclusao_laudo.categoria_birads' AS category,
        document -> '$.padrao_parenquimatoso.classificacao_ACR' AS density
    FROM (
        SELECT DISTINCT
            *,
            nullif(regexp_extract(resposta, '(?s)\{.*\}'), '') AS span,
            CASE
                WHEN erro_tipo IS NOT NULL THEN erro_tipo || ': ' || coalesce(erro_mensagem, '')
                WHEN span IS NULL THEN 'JSON não encontrado na resposta'
                -- DuckDB would accept trailing commas and NaN.
                WHEN NOT json_valid(span) OR regexp_matches(
                    regexp_replace(span, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
                THEN 'JSONDecodeError: JSON inválido'
            END AS erro
        FROM model_replies
    )
)
