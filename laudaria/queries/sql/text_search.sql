SELECT cd_atendimento, ds_laudo_medico, birads
FROM lifted_results
WHERE contains(ds_laudo_medico, 'calcificações')
