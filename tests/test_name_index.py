"""The index of name pieces finds what a plain substring test finds."""

from holofoil.operators.name_index import find_terms, name_pieces

NAMES = ["Éclair ex", "eclair EX (Full Art)", "100% Bit", "bit", "Bi", "b", "", None, "aaaa", "x" * 3000 + "needle", "İris", "🂡 ace 🂡"]
TERMS = ["ex", "EX", "e", "bit", "%", "(full", "aaa", "aaaaa", "needle", "éclair", " ", "", None, "absent", "🂡", "🂡 a", "i", "x" * 500]


def test_finds_every_name_that_contains_a_term(spark):
    names = spark.createDataFrame(list(enumerate(NAMES)), "product_id long, name string")
    terms = spark.createDataFrame([(t,) for t in TERMS + TERMS[:3]], "term string")
    got = find_terms(terms, names, name_pieces(names)).collect()
    want = {(t.lower(), i) for t in TERMS if t for i, n in enumerate(NAMES) if n and t.lower() in n.lower()}
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    assert find_terms(terms.limit(0), names, name_pieces(names)).collect() == []
    assert find_terms(terms, names.limit(0), name_pieces(names.limit(0))).collect() == []
