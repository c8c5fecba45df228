SELECT
    cd_atendimento, dt_processamento, processamento_sucesso, birads, acr, lateralidade, setting,
    comparacao_disponivel, num_achados
FROM lifted_results
