SELECT
    cd_atendimento, ds_laudo_medico, nm_procedimento, cd_ocorrencia, cd_ordem, cd_procedimento,
    dt_procedimento_realizado, dt_processamento, processamento_sucesso, laudo_estruturado,
    modelo_llm, erro_processamento, tempo_processamento_s, birads, acr, num_achados
FROM lifted_results
WHERE birads IN ('4', '5')
