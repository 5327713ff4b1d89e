-- Clean messages over the decrypted fields in view mensagem_texto (id_message, contrato, cpf, ddd, telefone, texto):
-- every message whose stored fields all decrypt, with its lot settings.
SELECT m.id_message, m.id_lot, m.id_status_message, m.status_nome, m.sent_date, m.last_date_status, p.contrato,
  NULLIF(regexp_replace(coalesce(p.cpf, ''), '[^0-9]', '', 'g'), '') AS cpf, p.ddd, p.telefone, p.texto, l.nome AS lote_nome, l.start_date,
  l.business_nome, l.service_nome, l.id_service_type, l.preco, l.id_step
FROM mensagem m JOIN mensagem_texto p ON p.id_message = m.id_message
LEFT JOIN lote l ON l.id_lot = m.id_lot
WHERE NOT ((m.contract IS NOT NULL AND p.contrato IS NULL) OR (m.cpf_cnpj_receiver IS NOT NULL AND p.cpf IS NULL)
  OR (m.area_code IS NOT NULL AND p.ddd IS NULL) OR (m.phone IS NOT NULL AND p.telefone IS NULL)
  OR (m.text IS NOT NULL AND p.texto IS NULL))
