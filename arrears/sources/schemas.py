"""Declared schemas of the collection and messaging tables, as Spark DDL.

Schema A keys phones by person (tax id), schema B keys everything by contract
id, and the messaging tables hold sends with encrypted personal fields. Money
is DECIMAL(18,2), times are TIMESTAMP_NTZ. Reading with these schemas makes a
drifted source fail at scan time.
"""

from __future__ import annotations

SCHEMAS: dict[str, str] = {
    "contrato": (
        "id_contr BIGINT, num_contrato STRING, cpf STRING, nome STRING, id_carteira INT, status INT, "
        "principal DECIMAL(18,2), prim_venc_original DATE, data_importacao TIMESTAMP_NTZ, "
        "bloqueio STRING, uf STRING, saldo_att STRING, email STRING, fones_importacao STRING, "
        "id_tel BIGINT"
    ),
    "acordo": (
        "id_acordo BIGINT, id_contr BIGINT, id_carteira INT, status INT, dt_acordo TIMESTAMP_NTZ, "
        "dt_gravacao TIMESTAMP_NTZ, total DECIMAL(18,2), num_parcelas INT, num_parc_aberto INT, "
        "venc_parc_aberto TIMESTAMP_NTZ, id_funcionario INT, datas_pagamento ARRAY<DATE>"
    ),
    "telefone": (
        "id_tel BIGINT, cpf STRING, ddd STRING, numero STRING, status INT, origem INT, "
        "nome_contato STRING, data_ult_cpc TIMESTAMP_NTZ, marcacao INT"
    ),
    "telefone_bloqueado": (
        "cpf STRING, ddd STRING, numero STRING, observacao STRING, inclusao TIMESTAMP_NTZ, "
        "origem_cadastro STRING"
    ),
    "historico": (
        "id_contr BIGINT, id_tel BIGINT, codigo INT, classe INT, data TIMESTAMP_NTZ, "
        "dt_carga TIMESTAMP_NTZ"
    ),
    "cadcontrato": (
        "cd_contrato BIGINT, contrato_unico STRING, contrato STRING, cpf STRING, nome STRING, "
        "cd_banco INT, ativo INT, suspenso STRING, uf_operacao STRING, vl_contrato DECIMAL(18,2), "
        "plano INT, dt_processamento TIMESTAMP_NTZ, dt_ult_acionamento TIMESTAMP_NTZ, "
        "dt_hora_retomada TIMESTAMP_NTZ, cd_ult_evento INT, cd_status_judicial INT, "
        "cd_tramite_judicial INT, tramite_nome STRING, dias_atraso INT, data_inicio_contrato DATE, "
        "desc_modalidade STRING, fones_cliente STRING"
    ),
    "cadprestacao": (
        "cd_contrato BIGINT, numero_prestacao INT, valor_principal DECIMAL(18,2), codigo_produto STRING, "
        "data_vencimento DATE, data_pagamento DATE"
    ),
    "cadcontato": (
        "cd_contrato BIGINT, canal STRING, ddd STRING, numero STRING, endereco STRING, ativo INT, "
        "bom INT, confirmado INT, cd_tipo_fone INT, dt_ult_cpc TIMESTAMP_NTZ, pontuacao INT"
    ),
    "cadacordo": (
        "cd_acordo BIGINT, cd_contrato BIGINT, id_acordo_api STRING, qtd_parcelas INT, "
        "dt_vencimento TIMESTAMP_NTZ, status INT, id_parcela_acordo BIGINT, linha_digitavel STRING, "
        "boleto_link STRING"
    ),
    "cadacionamento": (
        "cd_contrato BIGINT, cd_evento INT, evento_nome STRING, data_hora TIMESTAMP_NTZ, "
        "dt_carga TIMESTAMP_NTZ"
    ),
    "mensagem": (
        "id_message BIGINT, id_lot BIGINT, id_foreign_book_business INT, id_status_message INT, "
        "status_nome STRING, sent_date TIMESTAMP_NTZ, last_date_status TIMESTAMP_NTZ, contract STRING, "
        "cpf_cnpj_receiver STRING, area_code STRING, phone STRING, text STRING"
    ),
    "lote": (
        "id_lot BIGINT, nome STRING, usuario STRING, start_date TIMESTAMP_NTZ, id_book_business INT, "
        "business_nome STRING, business_apelido STRING, id_service INT, service_nome STRING, "
        "id_service_type INT, preco DECIMAL(18,4), id_step INT, step_nome STRING"
    ),
    "cadacordoparcela": (
        "id_parcela_acordo BIGINT, cd_acordo BIGINT, dt_acordo TIMESTAMP_NTZ, numero_parcela INT, "
        "valor DECIMAL(18,2), data_vencimento DATE, data_pagamento DATE"
    ),
}
