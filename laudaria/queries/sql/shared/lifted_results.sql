-- The stored results with each document and the fields lifted out of it.
SELECT
    * EXCLUDE (category, density, sides, reason),
    CASE WHEN json_type(category) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN regexp_replace(category ->> '$', '^4[ABC]$', '4') END AS birads,
    CASE WHEN json_type(density) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN density ->> '$' END AS acr,
    CASE WHEN document IS NOT NULL
        THEN coalesce(json_array_length(document, '$.descricao_achados'), 0)::INTEGER
    END AS num_achados,
    CASE WHEN json_type(sides) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN sides ->> '$' END AS lateralidade,
    CASE WHEN json_type(reason) IN ('VARCHAR', 'BIGINT', 'UBIGINT')
        THEN reason ->> '$' END AS setting,
    CASE document ->> '$.comparacao_exames_previos.disponivel'
        WHEN 'true' THEN true WHEN 'false' THEN false END AS comparacao_disponivel,
    CASE WHEN processamento_sucesso
        THEN coalesce(round(list_sum(scores) * 1e12) / nullif(len(scores) * 1e12, 0), 0)
    END AS confianca_media,
    CASE WHEN processamento_sucesso
        THEN coalesce(list_min(scores), 0)::DOUBLE END AS confianca_minima
FROM (
    SELECT
        *,
        document -> '$.categorias_diagnosticas_conclusao_laudo.categoria_birads' AS category,
        document -> '$.padrao_parenquimatoso.classificacao_ACR' AS density,
        document -> '$.tecnica.lateralidade' AS sides,
        document -> '$.setting.tipo' AS reason,
        [
            score::DOUBLE FOR score IN json_extract(document, '$.*.confianca')
            IF json_type(score) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        ] AS scores
    FROM (
        SELECT
            *,
            CASE
                WHEN NOT processamento_sucesso THEN NULL
                WHEN json_type(try_cast(laudo_estruturado AS JSON)) = 'OBJECT'
                THEN laudo_estruturado
                ELSE '{}'
            END::JSON AS document
        FROM processed_reports
    )
)
