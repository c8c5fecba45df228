-- One typed row per object in a stored document's findings array.
SELECT
    cd_atendimento,
    dt_processamento,
    indice::INTEGER AS indice,
    birads,
    CASE WHEN json_type(finding, '$.id_achado') = 'VARCHAR'
        THEN finding ->> '$.id_achado' END AS id_achado,
    CASE WHEN json_type(finding, '$.tipo_achado') = 'VARCHAR'
        THEN finding ->> '$.tipo_achado' END AS tipo_achado,
    CASE WHEN json_type(finding, '$.localizacao.lateralidade') = 'VARCHAR'
        THEN finding ->> '$.localizacao.lateralidade' END AS lateralidade,
    CASE WHEN json_type(finding, '$.localizacao.quadrante') = 'VARCHAR'
        THEN finding ->> '$.localizacao.quadrante' END AS quadrante,
    CASE WHEN json_type(finding, '$.tamanho.maior_diametro_mm') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN (finding -> '$.tamanho.maior_diametro_mm')::DOUBLE END AS maior_diametro_mm,
    CASE WHEN json_type(finding, '$.tamanho.comparacao_exame_anterior.evolucao') = 'VARCHAR'
        THEN finding ->> '$.tamanho.comparacao_exame_anterior.evolucao' END AS evolucao
FROM (
    SELECT
        *,
        unnest(range(num_achados)) AS indice,
        unnest(json_extract(document, '$.descricao_achados[*]')) AS finding
    FROM lifted_results
)
WHERE json_type(finding) = 'OBJECT'
