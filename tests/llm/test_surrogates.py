"""Surrogates of invented personal data."""

import re
import time

from tillroll.llm import surrogates
from tillroll.llm.surrogates import Permutation, entities, surrogate


def replaced(text, key=b"k"):
    keyed, out, end = Permutation(key), [], 0
    for a, b, kind in entities(text):
        out += [text[end:a], surrogate(text[a:b], kind, keyed)]
        end = b
    return "".join([*out, text[end:]])


def test_one_person_keeps_one_name():
    text = "Mr John Smith met Mrs O'Brien-Lopez. Mr Smith left; SMITH came back. John Smith's dog barked, said Ms. Lopez."
    new = re.fullmatch(r"Mr (\w+) (\w+) met Mrs (\w'\w+-\w+)\. Mr (\w+) left; (\w+) came back\. (\w+) (\w+)'s dog barked, said Ms\. (\w+)\.", replaced(text))
    given, surname, double, *others = new.groups()
    assert others == [surname, surname.upper(), given, surname, double.split("-")[1]]
    assert given in surrogates.GIVEN_NAMES[1] and surname != "Smith" and surname.istitle()


def test_names_that_are_also_words_stay_where_they_stand_alone():
    text = "Mrs Baker runs. A baker bakes. Baker Street is near."
    assert replaced(text).endswith(" runs. A baker bakes. Baker Street is near.") and "Mrs Baker" not in replaced(text)


def test_layout_does_not_matter():
    phones = ["+1 (212) 555-0187", "+1 212 555 0187", "+12125550187", "(212) 555-0187", "212.555.0187"]
    digits = [re.sub(r"\D", "", replaced(f"call {p} now"))[-10:] for p in phones]
    assert len(set(digits)) == 1 and digits[0] != "2125550187"
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4} now", replaced(f"call {phones[0]} now"))
    assert replaced("4111 1111 1111 1111").replace(" ", "") == replaced("4111111111111111")
    assert replaced("DE89 3704 0044 0532 0130 00").replace(" ", "") == replaced("DE89370400440532013000")
    iban = replaced("DE89370400440532013000").lower()
    assert int(iban[2:4]) == surrogates.iban_check(iban[:2], iban[4:]) and iban != "de89370400440532013000"
    assert replaced("Ann.Lee@Mail.example.com").lower() == replaced("ann.lee@mail.example.com")


def test_names_never_meet():
    keyed = Permutation(b"k")
    # All names of three letters with one vowel in the middle, and all listed ones.
    names = [a + b + c for a in "BCDFGHJKLMNPQRSTVWXYZ" for b in "aeiou" for c in "bcdfghjklmnpqrstvwxyz"] + sum(surrogates.GIVEN_NAMES, [])
    assert len({surrogates.name_surrogate(n, keyed).lower() for n in names}) == len({n.lower() for n in names})
    assert surrogates.name_surrogate("王伟", keyed) != "王伟"


def test_texts_full_of_entities(spark):
    text = " ".join(f"10.{i >> 16}.{i >> 8 & 255}.{i & 255}" for i in range(100_000)) + " Mr Smith " * 1000
    start = time.process_time()
    assert len(entities(text)) == 101_000 and time.process_time() - start < 10
    docs = spark.createDataFrame([(1, text), (2, "10.0.0.7, 212.555.0187 and (212) 555-0187"), (3, None)], "doc_id long, text string")
    new = surrogates.replace_entities(docs, "k").cache()
    assert surrogates.surrogate_clashes(new).count() == 0
    phones = new.where("doc_id = 2").selectExpr("inline(entities)").where("kind = 'phone'")
    assert phones.select("mark").distinct().count() == 1
    # A mark that was tampered with shows.
    bad = new.where("doc_id = 2").selectExpr("transform(entities, (e, i) -> named_struct('kind', e.kind, 'surrogate', e.surrogate, 'mark', string(i))) AS entities")
    assert [r.kind for r in surrogates.surrogate_clashes(bad).collect()] == ["phone"]
    assert surrogates.surrogate_clashes(new.limit(0)).count() == 0
