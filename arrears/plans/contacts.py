"""Contact selection: best phones and e-mails, blocklist checks, slots and lists.

Schema A keeps phones per person (digits-only tax id), schema B per contract.
Per-key choices are aggregates (``top1``) or windows over values already
reduced to one row per (key, value), so a person with many phone rows costs
one pre-aggregated row per map task rather than a skewed sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.functions import labels as L
from arrears.functions.columns import (
    date_lit,
    byte_length, csv_field, first_digit, first_mobile, full_phone, parse_phone_list, phone_type, tax_id_key,
    trim_ws, within_days,
)
from arrears.operators.joins import best_mobile_per_person, exclude_blocked, latest_phone_per_person, match_blocked
from arrears.operators.ranking import (
    asc, desc, first_by_order, rank_within, ranked_concat, to_slots, top1, top_n,
)
from arrears.plans.aging import oldest_unpaid
from arrears.settings import run_date, to_date
from arrears.sources.tables import tables


def latest_phone_by_cpf(spark: SparkSession, source) -> DataFrame:
    """Every schema-A contract with its person's phone of latest right-party contact."""
    t = tables(spark, source)
    best = latest_phone_per_person(t.telefone)
    contracts = t.contrato.select("id_contr", tax_id_key("cpf").alias("cpf_key"))
    return contracts.join(best, "cpf_key", "left").select(
        "id_contr", "id_tel", "ddd", "numero", "telefone", "data_ult_cpc"
    )


def best_mobile_by_contract(spark: SparkSession, source) -> DataFrame:
    """Each schema-A contract's confirmed, unblocked mobile with the latest contact; others drop."""
    t = tables(spark, source)
    best = best_mobile_per_person(t.telefone, t.telefone_bloqueado)
    contracts = t.contrato.select("id_contr", tax_id_key("cpf").alias("cpf_key"))
    return contracts.join(best, "cpf_key", "inner").select("id_contr", "id_tel", "telefone", "data_ult_cpc")


def unblocked_phones(spark: SparkSession, source) -> DataFrame:
    """Schema-A phones not blocked under their own owner."""
    t = tables(spark, source)
    phones = t.telefone.select("id_tel", "cpf", "ddd", "numero", "status", "data_ult_cpc")
    return exclude_blocked(phones, t.telefone_bloqueado)


def blocked_number_matches(spark: SparkSession, source) -> DataFrame:
    """Every (phone, block row) pair with the same area code and number, under any tax id."""
    t = tables(spark, source)
    phones = t.telefone.select("id_tel", "ddd", "numero", "cpf")
    pairs = match_blocked(phones, t.telefone_bloqueado)
    return pairs.select(
        "id_tel", "ddd", "numero", "cpf", "cpf_bloqueio",
        (F.regexp_replace("cpf", "[^0-9]", "") == F.regexp_replace("cpf_bloqueio", "[^0-9]", "")).alias("mesmo_cpf"),
        "observacao", "inclusao",
    )


def phone_slots_by_cpf(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """Each person's ``n`` most recently reached distinct phones in slots, with the total count."""
    t = tables(spark, source)
    names = [f"slot_{i:02d}" for i in range(1, n + 1)]
    distinct = (
        t.telefone.select(tax_id_key("cpf").alias("cpf_key"), full_phone("ddd", "numero").alias("telefone"), "data_ult_cpc")
        .filter(F.col("cpf_key").isNotNull() & F.col("telefone").isNotNull())
        .groupBy("cpf_key", "telefone")
        .agg(F.max("data_ult_cpc").alias("cpc"))
    )
    counts = distinct.groupBy("cpf_key").agg(F.count("*").alias("n_telefones"))
    latest = top_n(distinct, ["cpf_key"], [desc("cpc"), asc("telefone")], n)
    return to_slots(latest, ["cpf_key"], "telefone", n, names).join(counts, "cpf_key").select(
        F.col("cpf_key").alias("cpf"), "n_telefones", *names)


def ranked_phone_list(spark: SparkSession, source) -> DataFrame:
    """Each schema-A contract's distinct phones as one comma-separated list, latest contact first.

    The list is built per person (distinct values only) and joined to the
    person's contracts.
    """
    t = tables(spark, source)
    rows = t.telefone.select(tax_id_key("cpf").alias("cpf_key"), full_phone("ddd", "numero").alias("telefone"),
                             "data_ult_cpc").filter(F.col("cpf_key").isNotNull() & F.col("telefone").isNotNull())
    lists = ranked_concat(rows, ["cpf_key"], "telefone", [desc(F.max("data_ult_cpc"))], ",", "lista")
    contracts = t.contrato.select("id_contr", tax_id_key("cpf").alias("cpf_key"))
    return contracts.join(lists, "cpf_key", "inner").select("id_contr", "lista")


def contact_priority():
    """Phone contact priority of schema B: contacted before, confirmed, score, then number."""
    return [
        asc(F.col("dt_ult_cpc").isNull()),
        asc(F.coalesce(F.col("confirmado") != 1, F.lit(True))),
        desc("pontuacao"),
        asc("telefone"),
    ]


def distinct_contract_phones(phones: DataFrame) -> DataFrame:
    """One row per (contract, phone string); the best-ranked entry supplies its attributes."""
    rows = phones.withColumn("telefone", full_phone("ddd", "numero"))
    return top1(rows, ["cd_contrato", "telefone"], contact_priority()[:-1] + _phone_tie())


def rank_contract_phones(phones: DataFrame) -> DataFrame:
    """Distinct phones of each contract numbered by contact priority."""
    return rank_within(distinct_contract_phones(phones), ["cd_contrato"], contact_priority())


def _phone_tie():
    """Among entries of one number: latest contact, then type code, area code and number."""
    return [desc("dt_ult_cpc"), asc("cd_tipo_fone"), asc("ddd"), asc("numero")]


def contract_contact_summary(contacts: DataFrame) -> DataFrame:
    """Per contract, in one aggregate over its contact points: the first phone by contact
    priority (with its type code) and the preferred e-mail.

    The first phone among distinct numbers is the first raw phone row by
    (priority, number, tie-break), so no per-number pass is needed.
    """
    is_phone = (F.col("canal") == "FONE") & F.col("ddd").isNotNull() & F.col("numero").isNotNull()
    address = trim_ws("endereco")
    is_email = (F.col("canal") == "EMAIL") & F.coalesce(address != "", F.lit(False))
    rows = contacts.filter(is_phone | is_email).select(
        "cd_contrato", "canal", "ddd", "numero", "cd_tipo_fone", "confirmado", "pontuacao", "dt_ult_cpc",
        F.when(is_phone, full_phone("ddd", "numero")).alias("telefone"),
        F.when(is_email, address).alias("email"),
        F.coalesce((F.col("bom") == 1) & (F.col("confirmado") == 1), F.lit(False)).alias("_ok"),
        is_phone.alias("_fone"), is_email.alias("_mail"),
    )
    phone = first_by_order(rows, contact_priority() + _phone_tie(), ["telefone", "cd_tipo_fone"], "_p",
                           where=F.col("_fone"))
    email = first_by_order(rows, [desc("_ok"), asc("email")], ["email"], "_e", where=F.col("_mail"))
    return rows.groupBy("cd_contrato").agg(phone, email).select(
        "cd_contrato", F.col("_p.telefone").alias("telefone"), F.col("_p.cd_tipo_fone").alias("cd_tipo_fone"),
        F.col("_e.email").alias("email"))


def ranked_contacts_b(spark: SparkSession, source) -> DataFrame:
    """Contact-priority ranking of each schema-B contract's phones."""
    t = tables(spark, source)
    phones = t.cadcontato.filter(
        (F.col("canal") == "FONE") & F.col("ddd").isNotNull() & F.col("numero").isNotNull()
    ).select("cd_contrato", "ddd", "numero", "cd_tipo_fone", "confirmado", "pontuacao", "dt_ult_cpc")
    ranked = rank_contract_phones(phones)
    return ranked.select(
        "cd_contrato", "telefone", F.col("rank").cast("int").alias("rank"),
        L.decode("cd_tipo_fone", L.PHONE_TYPE_B).alias("tipo_telefone"), "confirmado", "pontuacao", "dt_ult_cpc",
    )


def best_email(contacts: DataFrame) -> DataFrame:
    """Per contract, a good and confirmed address if any, else any; smallest trimmed address."""
    rows = contacts.filter((F.col("canal") == "EMAIL") & F.col("endereco").isNotNull()).select(
        "cd_contrato", trim_ws("endereco").alias("email"),
        F.coalesce((F.col("bom") == 1) & (F.col("confirmado") == 1), F.lit(False)).alias("confirmado"),
    ).filter(F.col("email") != "")
    return top1(rows, ["cd_contrato"], [desc("confirmado"), asc("email")])


def best_email_b(spark: SparkSession, source) -> DataFrame:
    """The preferred e-mail address of each schema-B contract."""
    t = tables(spark, source)
    return best_email(t.cadcontato).select("cd_contrato", "email", "confirmado")


def emails_by_person(contracts: DataFrame) -> DataFrame:
    """Greatest stored e-mail per digits-only tax id, and the person's contract rows."""
    return (
        contracts.select(tax_id_key("cpf").alias("cpf"), "email")
        .filter(F.col("cpf").isNotNull())
        .groupBy("cpf")
        .agg(F.max("email").alias("email"), F.count(F.lit(1)).alias("contratos"))
    )


def best_email_by_cpf(spark: SparkSession, source) -> DataFrame:
    """The greatest e-mail per person across schema-A contracts."""
    t = tables(spark, source)
    return emails_by_person(t.contrato).filter(F.col("email").isNotNull())


def phone_validity(spark: SparkSession, source) -> DataFrame:
    """Validity policies and line type of every schema-A phone."""
    t = tables(spark, source)
    rows = t.telefone.select("id_tel", "ddd", "numero", full_phone("ddd", "numero").alias("fone"))
    lead = first_digit("numero")
    return rows.select(
        "id_tel", "fone",
        byte_length("fone").cast("int").alias("tamanho"),
        (byte_length("numero") >= 8).alias("min8"),
        (byte_length("fone") >= 11).alias("min11"),
        F.when(F.col("fone").isNull(), F.lit(None).cast("boolean"))
        .otherwise((byte_length("fone") == 11) & F.coalesce(lead.between(6, 9), F.lit(False))).alias("movel"),
        phone_type("fone").alias("tipo"),
    )


def first_mobile_from_text(spark: SparkSession, source) -> DataFrame:
    """First eleven-digit token of each schema-B contract's slash-separated phone text."""
    t = tables(spark, source)
    return t.cadcontrato.select("cd_contrato", first_mobile("fones_cliente").alias("celular"))


def phone_list_from_text(spark: SparkSession, source, n: int = 10) -> DataFrame:
    """Clean ordered list of distinct eleven-plus-digit phones from each contract's raw text."""
    t = tables(spark, source)
    rows = t.contrato.select("id_contr", parse_phone_list("fones_importacao", n).alias("telefones"))
    return rows.withColumn("quantidade", F.size("telefones").cast("int"))


def unified_debtor_contacts(spark: SparkSession, source) -> DataFrame:
    """Every phone known for a person across both schemas, with where it is known."""
    t = tables(spark, source)
    a = t.telefone.select(
        tax_id_key("cpf").alias("cpf"), full_phone("ddd", "numero").alias("telefone"),
        F.lit(True).alias("a"), F.lit(False).alias("b"), F.col("data_ult_cpc").alias("cpc"),
    )
    owners = t.cadcontrato.select("cd_contrato", tax_id_key("cpf").alias("cpf"))
    b = (
        t.cadcontato.filter(F.col("canal") == "FONE")
        .select("cd_contrato", full_phone("ddd", "numero").alias("telefone"), F.col("dt_ult_cpc").alias("cpc"))
        .join(owners, "cd_contrato", "inner")
        .select("cpf", "telefone", F.lit(False).alias("a"), F.lit(True).alias("b"), "cpc")
    )
    both = a.unionByName(b).filter(F.col("cpf").isNotNull() & F.col("telefone").isNotNull())
    merged = both.groupBy("cpf", "telefone").agg(
        F.bool_or("a").alias("em_a"), F.bool_or("b").alias("em_b"), F.max("cpc").alias("ultimo_cpc")
    )
    count_a = t.contrato.select(tax_id_key("cpf").alias("cpf")).groupBy("cpf").agg(
        F.count(F.lit(1)).alias("contratos_a"))
    count_b = owners.groupBy("cpf").agg(F.count(F.lit(1)).alias("contratos_b"))
    return (
        merged.join(count_a, "cpf", "left")
        .join(count_b, "cpf", "left")
        .select("cpf", "telefone", "em_a", "em_b", "ultimo_cpc",
                F.coalesce("contratos_a", F.lit(0)).alias("contratos_a"),
                F.coalesce("contratos_b", F.lit(0)).alias("contratos_b"))
    )


def contracts_without_contact_b(spark: SparkSession, source, as_of=None) -> DataFrame:
    """Active schema-B contracts with no usable phone and no e-mail: the skip-tracing worklist.

    The contact points are folded once per contract (usable or not, and how many
    phone rows), then joined to the contracts in stock.
    """
    t = tables(spark, source)
    d = run_date(spark, as_of)
    usable = (
        (F.col("canal") == "FONE") & (F.col("ativo") == 1) & (F.col("bom") == 1)
        & F.col("ddd").isNotNull() & F.col("numero").isNotNull()
    ) | ((F.col("canal") == "EMAIL") & (trim_ws("endereco") != ""))
    flags = t.cadcontato.groupBy("cd_contrato").agg(
        F.bool_or(F.coalesce(usable, F.lit(False))).alias("_usable"),
        F.count_if(F.col("canal") == "FONE").alias("_fones"),
    )
    dpd = oldest_unpaid(t.cadprestacao).select(
        "cd_contrato", F.datediff(date_lit(d), F.col("vencimento_mais_antigo")).alias("dias_atraso"))
    base = t.cadcontrato.filter((F.col("ativo") == 1) & F.col("cd_banco").isin(73, 74, 75)).select(
        "cd_contrato", "cpf", "nome", "cd_banco")
    return (
        base.join(flags, "cd_contrato", "left")
        .filter(~F.coalesce(F.col("_usable"), F.lit(False)))
        .join(dpd, "cd_contrato", "left")
        .select("cd_contrato", "cpf", "nome", "cd_banco", "dias_atraso",
                F.coalesce("_fones", F.lit(0)).cast("bigint").alias("fones_inativos"))
    )


DEFAULT_KEYWORDS = ("ACORDO", "ALEGA PAGTO")


def keyword_match(col, keywords) -> F.Column:
    """The first keyword contained in ``col``, ignoring case and accents; NULL if none."""
    text = F.expr(f"collate({col}, 'UNICODE_CI_AI')") if isinstance(col, str) else col
    expr = None
    for kw in keywords:
        cond = F.contains(text, F.lit(kw))
        expr = F.when(cond, F.lit(kw)) if expr is None else expr.when(cond, F.lit(kw))
    return expr


def event_keyword_matches(spark: SparkSession, source, keywords=DEFAULT_KEYWORDS, start=None, end=None) -> DataFrame:
    """Distinct schema-B events in a date range whose name contains a keyword."""
    t = tables(spark, source)
    d_end = to_date(end) if end is not None else run_date(spark)
    d_start = to_date(start) if start is not None else d_end.replace(day=1)
    events = t.cadacionamento.filter(
        within_days("data_hora", d_start, 0, (d_end - d_start).days) & F.col("evento_nome").isNotNull()
    ).select("cd_contrato", "cd_evento", "evento_nome", "data_hora").distinct()
    matched = events.withColumn("palavra", keyword_match("evento_nome", list(keywords)))
    return matched.filter(F.col("palavra").isNotNull())


def delimited_export(spark: SparkSession, source) -> DataFrame:
    """Schema-A contracts rendered as semicolon-delimited report lines."""
    t = tables(spark, source)
    fields = ["id_contr", "num_contrato", "cpf", "nome", "email", "fones_importacao"]
    return t.contrato.select("id_contr", F.concat_ws(";", *[csv_field(c) for c in fields]).alias("linha"))
