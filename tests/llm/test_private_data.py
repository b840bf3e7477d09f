import datetime
import re

import pytest
from pyspark.sql import functions as F

from playstats.llm import private_data

KEY = "made up for the test"

# All personal data and credentials here are made up for the test.
CHANGED = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "5500-0000-0000-0004", "3400 000000 00009"],
    "email": ["jo.doe+x@mail.example.com", "réné.34@mail7.example.com"],
    "phone": ["+1 (017) 555-7713", "(212) 555-0100", "212-555-0100", "+49 30 1234567", "+4915112345678", "212 555 0100",
              "030 1234567", "(030) 1234567", "0151/23456789", "020 7946 0958", "01 42 68 53 00", "01.42.68.53.00", "912 345 678", "91 234 56 78"],
    "ipv4": ["192.0.2.17", "8.8.4.4"],
    "date": ["1985-03-14", "14.03.1985", "14/03/1985", "12/31/1985"],
    "social security": ["123-45-6789", "899-99-9999"],
    "credential": ["token = b44e15e09fd311c3cf3163b66d5a9875b883d8ce", 'secret="made.up-8831/value', "API_KEY: 9233A8ECF7C5B09FE594",
                   "password: Summer2024", "passwd=Tr0ub4dor&3", 'password": "open.sesame'],
}
UNCHANGED = [
    "4111111111111112", "1985-02-30", "1785-03-14", "256.1.1.1", "1.2.3.4.5", "666-45-6789", "CC BY-NC 4.0",
    "x4111111111111111", "41111111111111111111111", "me@home", "token of 12 words", "password: required", "13/31/1985", "1 912 345 678", "678 900 000", "01-12-20", "1 045 300 200", "in 2020, 1,000,000 of 3.14",
]


def rewrite(spark, texts):
    docs = spark.createDataFrame([(n, text) for n, text in enumerate(texts)], "n long, text string")
    rows = docs.select("n", private_data.rewritten(F.col("text"), KEY).alias("new")).orderBy("n").collect()
    return [row.new for row in rows]


def shape(text):
    return re.sub(r"\d", "9", text)


def luhn(number):
    digits = [int(d) for d in re.sub(r"\D", "", number)][::-1]
    return sum(digits[::2] + [d * 2 - 9 * (d > 4) for d in digits[1::2]]) % 10 == 0


def test_every_kind_is_found_in_running_text(spark):
    cases = [(kind, value) for kind, values in CHANGED.items() for value in values]
    results = rewrite(spark, [f"Say {value}, and {value}." for _, value in cases])
    for (kind, value), new in zip(cases, results):
        first, second = new.pseudonyms
        assert first == second and first.kind == kind, value
        assert new.text == f"Say {first.value}, and {first.value}."
        assert value not in new.text
        if kind not in ("email", "credential", "ipv4"):
            assert shape(first.value) == shape(value)
        if kind == "card":
            assert luhn(first.value)


def test_what_fails_its_check_stays(spark):
    for text, new in zip(UNCHANGED, rewrite(spark, UNCHANGED)):
        assert (new.text, new.pseudonyms) == (text, [])


@pytest.mark.parametrize(("label", "length"), [("password", 8), ("password", 5000), ("token", 201), ("token", 5000), ("token", 300_000)])
def test_credentials_of_any_length(spark, label, length):
    value = ("made4Up.-_" * length)[: length - 1] + "x"  # made up for the test
    [new] = rewrite(spark, [f"{label} = {value}. Next"])
    assert re.fullmatch(rf"{label} = [0-9a-f]+\. Next", new.text) and len(new.text) == len(f"{label} = {value}. Next")


def test_repeated_labels_take_little_time(spark):
    [new] = rewrite(spark, ["password=" * 30_000 + " " + "token=" * 30_000 + " 192.0.2.17"])
    assert new.pseudonyms[-1].kind == "ipv4"


def test_neighbours_are_all_found(spark):
    text = "4111111111111111 5500000000000004 +1 (212) 555-0100 4111111111111111\n192.0.2.17 a.b@example.com"
    [new] = rewrite(spark, [text])
    assert [p.kind for p in new.pseudonyms] == ["card", "card", "phone", "card", "ipv4", "email"]
    assert re.split(r"[ \n]", new.text)[0] == re.split(r"[ \n]", new.text)[5]


def test_equal_values_in_other_layouts_stay_linked(spark):
    card, spaced, phone, national, iso, german, american, berlin, abroad = (
        new.pseudonyms[0].value
        for new in rewrite(spark, [
            "4111111111111111", "4111 1111 1111 1111", "+1 (212) 555-0100", "212-555-0100", "1985-03-14", "14.03.1985",
            "03/14/1985", "030 1234567", "+49 30 1234567",
        ])
    )
    assert card == spaced.replace(" ", "")
    assert re.sub(r"\D", "", phone)[1:] == national.replace("-", "")
    assert iso == "-".join(german.split(".")[::-1])
    month, day, year = american.split("/")
    assert iso == f"{year}-{month}-{day}"
    assert berlin[0] == "0" and berlin[1:] == abroad.removeprefix("+49 ")


def test_dates_are_permuted_one_to_one(spark):
    days = spark.sql("select explode(sequence(date'1900-01-01', date'2099-12-31')) as day")
    new = days.select(private_data.rewritten(F.col("day").cast("string"), KEY)["text"].alias("day"))
    got = {datetime.date.fromisoformat(row.day) for row in new.collect()}
    assert (len(got), min(got), max(got)) == (73049, datetime.date(1900, 1, 1), datetime.date(2099, 12, 31))


def test_other_values_get_other_pseudonyms(spark):
    bodies = [f"{n:03d}-{n % 99 + 1:02d}-{n + 1:04d}" for n in range(1, 900) if n != 666]
    values = [new.pseudonyms[0].value for new in rewrite(spark, bodies)]
    assert len(set(values)) == len(bodies)
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", value) for value in values)


def test_odd_rows(spark):
    long_text = "x" * 300_000 + " a.b@example.com " + "1" * 300_000 + "." * 300_000 + " 192.0.2.17"
    rows = [(1, None, "a"), (2, "", None), (None, "192.0.2.17", "b"), (None, "192.0.2.17", "b"), (5, long_text, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pseudonyms string")
    new = private_data.pseudonymise(docs, KEY)
    assert new.schema.names == docs.schema.names
    got = new.collect()
    assert [tuple(row) for row in got[:2]] == rows[:2]
    assert got[2] == got[3] and got[2].text != "192.0.2.17"
    assert got[4].text.startswith("x" * 300_000 + " user-") and "192.0.2.17" not in got[4].text
    assert private_data.pseudonymise(docs.limit(0), KEY).count() == 0


def test_another_key_gives_other_pseudonyms(spark):
    docs = spark.createDataFrame([("4111111111111111",)], "text string")
    assert private_data.pseudonymise(docs, "a").collect() != private_data.pseudonymise(docs, "b").collect()


@pytest.mark.parametrize("folder", ["sf0001", "odd_dir"])
def test_documents_keep_all_else(spark, request, folder, monkeypatch):
    monkeypatch.setenv(private_data.KEY_VARIABLE, KEY)
    tables = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    new = private_data.document_pseudonyms(spark, tables).collect()
    assert len(new) == docs.count()
    untouched = {(row.doc_id, row.text) for row in new if row.n_private == 0}
    assert untouched <= {(row.doc_id, row.text) for row in docs.select("doc_id", "text").collect()}
    assert not [row for row in new if re.search(r"@mail\d+\.example\.com", row.text or "")]
