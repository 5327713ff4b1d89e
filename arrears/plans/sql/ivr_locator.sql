-- Active contracts of portfolios 74 and 75 with up to ten active phones in slots, empty constants.
WITH c AS (
  SELECT cd_contrato, contrato, cpf, nome, cd_banco FROM cadcontrato WHERE ativo = 1 AND cd_banco IN (74, 75)
), p AS (
  SELECT cd_contrato, ddd || numero AS t, max(dt_ult_cpc) AS m FROM cadcontato
  WHERE canal = 'FONE' AND ativo = 1 AND ddd IS NOT NULL AND numero IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY cd_contrato ORDER BY m DESC NULLS LAST, t) AS rn FROM p
)
SELECT c.cd_contrato, c.contrato, c.cpf, c.nome, c.cd_banco,
  max(CASE WHEN rn = 1 THEN t END) AS dddtelefone1,
  max(CASE WHEN rn = 2 THEN t END) AS dddtelefone2,
  max(CASE WHEN rn = 3 THEN t END) AS dddtelefone3,
  max(CASE WHEN rn = 4 THEN t END) AS dddtelefone4,
  max(CASE WHEN rn = 5 THEN t END) AS dddtelefone5,
  max(CASE WHEN rn = 6 THEN t END) AS dddtelefone6,
  max(CASE WHEN rn = 7 THEN t END) AS dddtelefone7,
  max(CASE WHEN rn = 8 THEN t END) AS dddtelefone8,
  max(CASE WHEN rn = 9 THEN t END) AS dddtelefone9,
  max(CASE WHEN rn = 10 THEN t END) AS dddtelefone10,
  '' AS constante_1, '' AS constante_2, '' AS constante_3
FROM c JOIN r ON r.cd_contrato = c.cd_contrato
GROUP BY c.cd_contrato, c.contrato, c.cpf, c.nome, c.cd_banco
