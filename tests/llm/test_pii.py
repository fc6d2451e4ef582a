import hashlib
import re

from carelake.llm.pii import find_personal_data, personal_data_report, redact

# Invented data: the numbers only satisfy the checksums.
TEXTS = [
    "Mail bo.b+1@mail.example.com_x@y.org or é@a.b, a@@b.c, @x.y", "ip 1.2.3.4.5.6.7.8 and 256.1.1.1 300.1.2.3.4 01.002.3.255", "card 4111 1111-1111 1111, 4111111111111112  5",
    "call +49 (30) 12345-678. or +1 2 or ++1 (255) 555-8013 9", "IBAN DE89 3704 0044 0532 0130 00 and GB82WEST12345698765433", "ssn 123-45-6789, 123-45-6789000", "x 123-45-6789",
    "password=a9ce335683f9772ddc end", "", None, "1" * 50_000, "a" * 50_000, "1.2." * 9_000, "1 " * 20_000, "😀 " * 30 + "x@y.zz", "x@y.zz " * 700, "+1 234 567 890" + "-" * 30_000,
]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def base_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True), ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern, valid) in enumerate(rules)
             if not (len(text) == 50_000 and kind in ("email", "ip")) for m in re.finditer(pattern, text) if valid(m)]
    return [place for _, _, place in sorted(found)]


def test_base_spans_equal_plain_matching(spark, tmp_path):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, score string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = personal_data_report(spark, str(tmp_path)).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        expected = base_spans(TEXTS[row.doc_id] or "")
        assert row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest(), (row, expected)
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(p.startswith(k) for p in expected) for k in ("email", "ip", "card", "phone")]
        assert set(expected) <= set(row.spans.split(",")) | {""}


def test_checksums_context_and_redaction(spark):
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(TEXTS)], "doc_id long, text string, personal_data string")
    found = {r.doc_id: [s.kind for s in r.found] for r in find_personal_data(docs, into="found").collect()}
    assert found[4].count("iban") == 1 and found[5] == ["ssn"] and found[6] == [] and found[7] == ["secret"]
    clean = {r.doc_id: r for r in redact(docs).collect()}
    assert clean[7].text == "[SECRET] end" and clean[9].text is None and clean[11].text == TEXTS[11] and clean[4].text.startswith("IBAN [IBAN] and GB82")
    assert redact(docs).columns == docs.columns and redact(docs.limit(0)).count() == 0


def test_secrets_in_all_spellings_leave_nothing_behind(spark):
    # Made-up secrets.
    value = "04dbebab91ab"
    texts = [f'token = "{value}" end', f"TOKEN = '{value}' end", f"Api_Key={value} end", f"password: {value} end", f'{{"password": "{value}"}} end',
             f"secret={value * 40} end", f'secret="{value * 4000}" end', f'pwd="{value}, \\"{value} {value}" end', f'token="{value} end']
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    clean = [r.text for r in redact(docs).orderBy("doc_id").collect()]
    assert clean == ["[SECRET] end"] * 4 + ['{"[SECRET]} end'] + ["[SECRET] end"] * 4


def test_iban_ends_at_the_length_of_its_country(spark):
    # Invented sentences around sample account numbers.
    texts = ["DE89 3704 0044 0532 0130 00 BIC COBADEFF", "DE89370400440532013000 EUR 50", "DE89 3704 0044 0532 0130 00 50 EUR", "BE20 DE89 3704 0044 0532 0130 00",
             "NO93 8601 1117 947 GB82 WEST 1234 5698 7654 32 A1", "DE88 3704 0044 0532 0130 00 BIC", "DE893704004405320130001"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = find_personal_data(docs).orderBy("doc_id").collect()
    ibans = [[texts[r.doc_id][s.start:s.end] for s in r.personal_data if s.kind == "iban"] for r in found]
    german = "DE89 3704 0044 0532 0130 00"
    assert ibans == [[german], [german.replace(" ", "")], [german], [german], ["NO93 8601 1117 947", "GB82 WEST 1234 5698 7654 32"], [], []]
