from importlib import resources

from tessera.llm.licences import KNOWN, find_licences


def test_spellings_and_copyright_lines_do_not_matter(spark):
    licence = dict(KNOWN[:2])["0BSD"]
    changed = "Copyright (c) 2020 A. Person\n\n" + licence.upper().replace(", ", " ,\n").replace("SOFTWARE", "*Software*")
    rows = [(1, licence), (2, changed), (3, licence + " More."), (4, "Own words.\nReleased under the M.I.T. licence!\nReleased under the MIT Licence"),
            (5, None), (6, ""), (7, "..."), (8, licence), (8, licence)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, licence string")
    found = sorted((r.id, r.licence, r.notices) for r in find_licences(table, "doc_id", "text").collect())
    assert found == [(1, "0BSD", []), (2, "0BSD", []), (3, None, []), (4, None, ["MIT"]), (5, None, []), (6, None, []), (7, None, []),
                     (8, "0BSD", []), (8, "0BSD", [])]
    assert find_licences(table.limit(0), "doc_id", "text").count() == 0


def test_whole_licences_are_known_with_and_without_title(spark):
    folder = resources.files("tessera.llm").joinpath("licence_texts")
    apache, gpl = (folder.joinpath(f"{name}.txt").read_text("utf-8") for name in ("Apache-2.0", "GPL-3.0"))
    short = {name: text for name, text in KNOWN if len(text) > 200}
    mine = "Copyright (c) 2020 A. Person"
    cases = [("Apache-2.0", apache), ("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 A. Person")),
             ("Apache-2.0", apache.partition("   APPENDIX")[0]), ("GPL-3.0", gpl), ("GPL-3.0", gpl.strip().partition("\n\n")[2]),
             ("MIT", f"MIT License\n\n{mine}\n\n{short['MIT']}"), ("ISC", f"ISC License\n\n{mine}\n\n{short['ISC']}"),
             ("BSD-3-Clause", f"BSD 3-Clause License\n\n{mine}\nAll rights reserved.\n\n{short['BSD-3-Clause']}"),
             ("BSD-2-Clause", short["BSD-2-Clause"]), ("0BSD", short["0BSD"])]
    table = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id long, text string")
    found = {r.id: r.licence for r in find_licences(table, "doc_id", "text").collect()}
    assert found == {i: name for i, (name, _) in enumerate(cases)}
