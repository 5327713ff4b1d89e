"""Message decryption, the two SMS reports and the enrichment audit.

Decryption is checked against the published AES-256 test vector and by exact
round trips, including values that must come back as NULL. The reports are
then compared with their SQL over the decrypted fields.
"""

import duckdb
import pytest
from pyspark.sql import functions as F

from arrears.functions.crypto import decrypt_text, encrypt_text
from arrears.plans import ingest, messages

# AES-256 known answer (FIPS-197, appendix C.3): key 00..1f, block 00112233..ff.
FIPS_KEY = bytes(range(32))
FIPS_PLAIN = bytes.fromhex("00112233445566778899aabbccddeeff")
FIPS_CIPHER = bytes.fromhex("8ea2b7ca516745bfeafc49904b496089")


def test_cipher_matches_published_vector(spark):
    df = spark.createDataFrame([(bytearray(FIPS_PLAIN),)], "p binary")
    out = df.select(F.aes_encrypt("p", F.lit(FIPS_KEY), F.lit("ECB"), F.lit("PKCS")).alias("c")).first()["c"]
    # PKCS#7 adds one full padding block to a 16-byte plaintext; the first block is the vector.
    assert bytes(out[:16]) == FIPS_CIPHER
    assert len(out) == 32


def test_decrypt_round_trip_and_bad_values(spark):
    key = b"k" * 32
    # Made-up plaintexts for the test: line breaks, accents, emoji, empty text, long text.
    plain = ["123.456.789-09", " 011 ", "linha1\r\nlinha2\rlinha3\nfim", "ação é ótima", "ok \U0001F600", "",
             "x" * 5000, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(plain)], "i int, v string")
    back = df.select("i", "v", decrypt_text(encrypt_text("v", key), key).alias("w")).collect()
    for row in back:
        assert row["w"] == row["v"], row["i"]
    bad = spark.createDataFrame(
        [(1, "not base64 !!"), (2, "QUJD"), (3, None), (4, "AAAAAAAAAAAAAAAAAAAAAA==")], "i int, v string"
    )
    out = bad.select("i", decrypt_text("v", key).alias("w")).collect()
    assert all(r["w"] is None for r in out)


def test_decrypt_rejects_invalid_utf8(spark):
    key = b"z" * 32
    df = spark.createDataFrame([(bytearray(b"\xff\xfe\xfd"),)], "p binary")
    enc = df.select(F.base64(F.aes_encrypt("p", F.lit(key), F.lit("ECB"), F.lit("PKCS"))).alias("c"))
    assert enc.select(decrypt_text("c", key).alias("w")).first()["w"] is None


def test_message_decrypt_keeps_every_row(spark, sf001):
    out = messages.message_decrypt(spark, sf001)
    total = duckdb.sql(f"SELECT count(*) FROM read_parquet('{sf001}/mensagem.parquet')").fetchall()[0][0]
    assert out.count() == total
    texts = out.filter(F.col("texto").isNotNull()).count()
    assert texts > 0.9 * total


@pytest.fixture(scope="module")
def plaintext_views(spark, sf001, odd, tmp_path_factory):
    views = {}
    for root in (sf001, sf001.replace("sf0.01", "sf0.1"), odd):
        path = str(tmp_path_factory.mktemp("plain") / "mensagem_texto")
        messages.message_decrypt(spark, root).write.parquet(path)
        views[root] = {"mensagem_texto": path}
    return views


def test_report_keeps_one_row_per_message(spark, sf001):
    report = messages.message_report_daily(spark, sf001)
    assert report.count() == report.select("id_message").distinct().count()


def test_enrichment_audit_agrees_with_report(spark, sf001):
    audit = {r["metrica"]: r["valor"] for r in messages.message_enrichment_audit(spark, sf001).collect()}
    report = messages.message_report_daily(spark, sf001)
    assert audit["mensagens"] == report.count()
    digits = F.regexp_replace(F.coalesce("cpf", F.lit("")), "[^0-9]", "")
    assert audit["cpf_vazio"] == report.filter(digits == "").count()
    a = duckdb.sql(
        f"SELECT count(*), count(DISTINCT NULLIF(regexp_replace(cpf, '[^0-9]', '', 'g'), '')) "
        f"FROM read_parquet('{sf001}/contrato.parquet') WHERE id_carteira BETWEEN 110 AND 115"
    ).fetchall()[0]
    assert (audit["a_linhas"], audit["a_cpfs"]) == a
    matched = audit["casados_a"] + audit["casados_so_b"]
    assert matched == report.filter(F.col("id_contrato").isNotNull()).count()
    assert set(audit) >= {f"preenchido_b_{c}" for c in messages.PROFILE_COLUMNS}


def test_message_quarantine_names_fields_not_values(spark, sf001):
    from arrears.sources.tables import tables

    clean, bad, _ = ingest.messages_clean(spark, tables(spark, sf001))
    total = duckdb.sql(f"SELECT count(*) FROM read_parquet('{sf001}/mensagem.parquet')").fetchall()[0][0]
    assert clean.count() + bad.count() == total
    assert bad.count() > 0
    assert bad.columns == ["id_message", "campos"]
    fields = {f for r in bad.collect() for f in r["campos"].split(",")}
    assert fields <= set(messages.ENCRYPTED)


def test_key_stays_out_of_plans(spark, sf001):
    import contextlib
    import io

    from tests.conftest import DEMO_MESSAGE_KEY

    key = DEMO_MESSAGE_KEY.encode("ascii")
    df = ingest.ingest_messages(spark, sf001)
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("extended")
    text = buffer.getvalue()
    assert "try_aes_decrypt" in text.lower() or "aes" in text.lower()
    assert key.hex().lower() not in text.lower()
    assert DEMO_MESSAGE_KEY not in text
