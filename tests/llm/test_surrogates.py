from repopulse.llm import surrogates

# All persons, numbers and keys below are made up for the test.
TEXT = 'Mrs. Anna Smith (anna.s@shop.org) and Mr. John Smith: +1 (212) 555-0134, card 4111 1111 1111 1111, 10.2.3.4, token = "0a1b2c3d4e5f60718293a4b5c6d7e8f90a1b2c3d"'


def test_kind_format_and_references_are_kept(documents, clashing):
    docs = clashing(documents([(1, TEXT), (2, "mail anna.s@shop.org, Herr Smith"), (3, "version 2.0 = fine: 1,024 at 10:30"), (4, None), (5, ""), (1, TEXT)]))
    got = surrogates.with_surrogates(docs, "key")
    assert got.columns == [*docs.columns, "n_replaced"]
    rows = {r.doc_id: r for r in got.collect()}
    assert got.count() == 6
    assert (rows[3].text, rows[4].text, rows[5].text) == ("version 2.0 = fine: 1,024 at 10:30", None, "")
    new = rows[1].text
    for gone in ("Anna", "John", "anna.s", "shop", "555-0134", "4111", "10.2.3.4", "0a1b2c3d"):
        assert gone not in new
    found, old = surrogates.entities(new), surrogates.entities(TEXT)
    assert [kind for _, _, kind in found] == [kind for _, _, kind in old]
    values = [new[a:b] for a, b, _ in found]
    assert values[1] == values[4] == rows[2].text.split()[-1]
    assert values[2] in rows[2].text
    assert values[0][0].isupper() and values[0].endswith("a")
    card = next(v for v, (_, _, kind) in zip(values, found) if kind == "number").replace(" ", "")
    assert card[-1] == surrogates.check_digit(card[:-1])


def test_later_mentions_of_a_name_get_its_surrogate(documents):
    # The persons are made up for the test.
    texts = [
        "Smith was late. Mr. John Smith called. Smith's car, Smithson and John.",
        "Prof. Dr. Weber wrote to Smith@shop.org; Weber",
        "Smith without a title",
        "Dr Smith",
    ]
    new = {r.doc_id: r.text for r in surrogates.with_surrogates(documents(list(enumerate(texts))), "key").collect()}
    smith, weber = new[3].split()[1], new[1].split()[2]
    john = new[0].split()[4]
    assert not {"Smith", "John", "Weber"} & {smith, john, weber}
    assert new[0] == f"{smith} was late. Mr. {john} {smith} called. {smith}'s car, Smithson and {john}."
    assert new[1].startswith(f"Prof. Dr. {weber} wrote to ") and new[1].endswith(f".example; {weber}")
    assert new[2] == texts[2]


def test_no_value_survives_in_any_script_or_format(documents):
    # Names and numbers are made up for the test.
    names = ["Yu", "Li", "Wyx", "Šimůnek", "Иванов", "Щукина", "Παππάς", "李明", "محمد", "O", "SMITH"]
    phones = ["+12125550134", "+1 (212) 555-0134", "+49 30 1234567", "(212) 555-0134", "212-555-0134", "+442071234567"]
    titled = [f"Dr. {n} called. Later {n} and {n.upper()} left." for n in names]
    texts = [*titled, *(f"call {p} now" for p in phones)]
    new = {r.doc_id: r.text for r in surrogates.with_surrogates(documents(list(enumerate(texts))), "key").collect()}
    for i, name in enumerate(names):
        if surrogates.entities(texts[i]):
            assert name.lower() not in new[i].lower().replace("called", "").replace("later", "").replace("left", ""), (name, new[i])
            words = new[i].replace(".", "").split()
            assert words[1] == words[4] and words[1].upper() == words[6].upper()
        else:
            assert len(name) == 1
    for i, phone in enumerate(phones, len(names)):
        got = new[i][5:-4]
        assert got != phone and [c.isdigit() for c in got] == [c.isdigit() for c in phone]


def test_surrogates_of_a_small_space_stay_distinct(spark):
    names = [a + b for a in "BCDFGHJKLMNPRSTVWZ" for b in "ae"]
    table = surrogates.surrogate_table(spark.createDataFrame([("name", n) for n in names], "kind string, value string"), "key").collect()
    assert len({r.surrogate for r in table}) == len(names)
    assert not {r.surrogate for r in table} & set(names)


def test_empty_table(documents):
    assert surrogates.with_surrogates(documents([]), "key").count() == 0
