import random
import re

from glint.llm.personal_data import KINDS, find_personal_data, train_personal_data_model


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def brute_force(text):
    """The fixed formats as plain patterns."""
    found = []
    for kind, pattern in enumerate([
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            valid = [True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True, 12 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15]
            if valid[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_fixed_formats_equal_plain_patterns(spark):
    pick = random.Random(4)
    parts = ["a", ".", "@", "b-c", "_", "1", "25", "255", "256", " ", "-", "+1", "(", ")", "é", "\U0001f600", "4111 1111 1111 1111", "0001.2.3.4", "\n"]
    # All numbers and addresses are made up for the test.
    texts = [None, "", "a@b.c@d.e", "a@b.c_d@e.f.", "1.2.3.4.5.6.7.8", "x" * 60_000 + "@y.z", "9" * 50_000, "1." * 20_000, "a@" + "b." * 20_000 + "c"]
    texts += ["".join(pick.choices(parts, k=pick.randint(1, 40))) for _ in range(500)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, base string")
    rows = find_personal_data(docs, None).collect()
    assert len(rows) == 2 * len(texts)
    for r in rows:
        assert [tuple(s) for s in r.base] == brute_force(texts[r.doc_id]), texts[r.doc_id]
    assert find_personal_data(docs.limit(0), train_personal_data_model(docs.limit(0))).count() == 0


def test_trees_confirm_lookalikes_and_spare_other_numbers(spark):
    pick = random.Random(8)
    digits = lambda n: "".join(pick.choices("0123456789", k=n))
    docs = [(i, f"call +1 ({digits(3)}) 555-{digits(4)} now") for i in range(300)]
    docs += [(1000 + i, f"order {digits(8)} and {digits(4)}/{digits(4)} sent") for i in range(300)]
    table = spark.createDataFrame(docs, "doc_id long, text string")
    model = train_personal_data_model(table)
    # The plus sign is missing, so no fixed format holds it.
    new = spark.createDataFrame([(1, "call 1 (202) 555-0101 now"), (2, "order 12345678 sent")], "doc_id long, text string")
    found = {r.doc_id: [KINDS[s.kind] for s in r.spans] for r in find_personal_data(new, model).collect()}
    assert found == {1: ["other"], 2: []}
