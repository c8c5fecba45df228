SELECT
    cd_atendimento, dt_processamento, processamento_sucesso, modelo_llm, erro_processamento, birads,
    count(DISTINCT dt_processamento) OVER (PARTITION BY cd_atendimento) AS execucoes
FROM lifted_results
QUALIFY row_number() OVER (
    PARTITION BY cd_atendimento
    ORDER BY processamento_sucesso DESC, dt_processamento DESC, modelo_llm, laudo_estruturado,
        erro_processamento) = 1
