SELECT
    cd_atendimento, modelo, temperatura, max_tokens, sistema AS mensagem_sistema,
    concat_ws(chr(10) || chr(10), instrucoes, '---', cabecalho, ds_laudo_medico, '---', lembrete)
        || chr(10) AS mensagem_usuario
FROM waiting_reports
JOIN model_endpoints ON modelo = 'modelo-grande'
WHERE NOT blank
