import zipfile

import pytest

from millrace.plans import quizzes, quizzes_sql
from millrace.runtime import create_local_df
from millrace.sources.tables import load
from tests.support import (
    INF,
    NAN,
    assert_matches_sql,
    assert_rows,
    get_test_id,
    get_executed_plan,
    run_sql,
)

QUERIES = [
    (quizzes.quiz_gradebook_clean, quizzes_sql.GRADEBOOK_CLEAN_SQL),
    (quizzes.quiz_pair_totals, quizzes_sql.PAIR_TOTALS_SQL),
    (quizzes.quiz_workbook_preview, quizzes_sql.WORKBOOK_PREVIEW_SQL),
    (quizzes.quiz_column_profile, quizzes_sql.COLUMN_PROFILE_SQL),
    (quizzes.quiz_grade_summary, quizzes_sql.GRADE_SUMMARY_SQL),
    (quizzes.quiz_grade_box_stats, quizzes_sql.GRADE_BOX_STATS_SQL),
    (quizzes.quiz_score_extremes, quizzes_sql.SCORE_EXTREMES_SQL),
    (quizzes.quiz_grade_bins, quizzes_sql.GRADE_BINS_SQL),
]


def make_attempt(quiz, row_no, student_id, time_taken, grade, *scores, course="c"):
    return (
        course,
        quiz,
        row_no,
        student_id,
        "Finished",
        None,
        "-",
        time_taken,
        grade,
        *scores,
        *[None] * (6 - len(scores)),
    )


@pytest.fixture(scope="module")
def odd(make_tables):
    return make_tables(
        quiz_attempts=[
            make_attempt("Sets", 1, 7, "12 mins 5 secs", 0.0, "1.5", "3.33"),
            make_attempt("Sets", 2, 8, "1 min", 2.0, "-", "3.33"),
            make_attempt("Sets", 4, None, None, 2.1, "4.5", "3.33"),
            make_attempt("Sets", 5, 9, "2 hours 3 mins", 10.0, " 3", "1e3"),
            make_attempt("Sets", 6, 10, "45 secs", NAN, "+3", "3.33\n"),
            make_attempt("Sets", 70000, 8, "9 mins", 2.0, "3", None),
            make_attempt("Files", 1, 7, "7 mins 54 secs", -0.0, "-0.5"),
            make_attempt("Files", 2, 7, "7 mins 55 secs", 0.0, "0.99"),
            make_attempt("Files", 70000, 9, "", INF, "-"),
            make_attempt("Files", 70001, None, "1 sec", None, "0"),
            make_attempt("Loops", 1, 1, "-", 5.0),
            make_attempt("Loops 2", 1, 1, "-", None),
            make_attempt("loops", 1, 1, "-", 5.0, course="d"),
        ]
    )


@pytest.mark.parametrize("tables", ["small", "odd"])
@pytest.mark.parametrize("query, sql", QUERIES, ids=get_test_id)
def test_query_matches_sql(spark, request, tables, query, sql):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, folder), sql, folder)


def test_gradebook_deduplicates_after_imputing_scores(spark, odd):
    gradebook = quizzes.quiz_gradebook_clean(spark, odd).filter("quiz = 'Sets'")
    assert_rows(
        gradebook.select("row_no", "student_id", "seconds", "q1"),
        [
            (1, 7, 725.0, 1.5),
            (2, 8, 60.0, 3.0),
            (4, None, 0.0, 4.5),
            (5, 9, None, 3.0),
            (6, 10, 45.0, 3.0),
            (70001, 5, 207.5, 3.0),
        ],
    )


def test_bins_include_their_upper_edge(spark, odd):
    bins = (
        quizzes.quiz_grade_bins(spark, odd)
        .filter("course = 'c' AND n > 0")
        .select("quiz", "bin", "students")
    )
    assert_rows(
        bins,
        [
            ("Sets", 1, "7,8"),
            ("Sets", 2, ""),
            ("Sets", 5, "9"),
            ("Files", 3, "7,7"),
            ("Loops", 3, "1"),
        ],
    )


def test_approximate_quartiles_are_within_rank_error_bound(spark, small):
    _, rows = run_sql(
        "SELECT quiz, list(grade) FROM quiz_attempts WHERE isfinite(grade) GROUP BY quiz",
        small,
    )
    grades = dict(rows)
    estimates = quizzes.quiz_grade_quartiles_approx(spark, small).collect()
    assert len(estimates) == 3 * len(grades)
    for quiz, p, n, estimate in estimates:
        assert n == len(grades[quiz]) and estimate in grades[quiz]
        assert sum(grade < estimate for grade in grades[quiz]) <= (p + 0.001) * n + 1
        assert sum(grade <= estimate for grade in grades[quiz]) >= (p - 0.001) * n - 1


def test_preview_limits_workbook_rows_before_shuffle(spark, tiny):
    assert "Partial" in get_executed_plan(quizzes.quiz_workbook_preview(spark, tiny))


def test_error_lists_missing_columns(spark, tiny):
    with pytest.raises(ValueError, match="missing columns: grade, q3"):
        quizzes.build_gradebooks(load(spark, tiny, "quiz_attempts").drop("grade", "q3"))


def test_export_headers_in_parquet_are_normalised(spark, tmp_path):
    path = str(tmp_path / "export.parquet")
    schema = "id long, `Time taken` string, `Grade/45.00` double, `Q. 1 /5.00` string, `row_ no` long"
    create_local_df(spark, [(1, "1 min", 2.0, "-", 1)], schema).write.parquet(path)
    assert quizzes.read_attempts(spark, path).columns == [
        "student_id",
        "time_taken",
        "grade",
        "q1",
        "row_no",
    ]


def write_workbook(path):
    """Write a realistic XLSX workbook with shared and rich-text strings, missing rows and cells, and a second sheet."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    members = {
        "xl/workbook.xml": f"""<workbook {main_xmlns} xmlns:r="urn:links">
            <sheets><sheet name="Grades" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>""",
        "xl/_rels/workbook.xml.rels": """<Relationships>
            <Relationship Id="a" Target="worksheets/sheet1.xml"/>
            <Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>""",
        "xl/sharedStrings.xml": f"""<sst {main_xmlns}><si><t>Time taken</t></si><si><t>Grade/45.00</t></si>
            <si><r><t>Q. 1</t></r><r><t> /5.00</t></r></si><si><t>id</t></si><si><t>1 min 2 secs</t></si></sst>""",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"""<worksheet {main_xmlns}><sheetData>
            <row r="1"><c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c>
                <c r="AB1" t="s"><v>3</v></c></row>
            <row r="2"><c r="A2" t="s"><v>4</v></c><c r="B2"><f>1+1</f><v>2.5</v></c>
                <c r="AB2"><v>9007199254740993</v></c></row>
            <row r="4"><c r="C4" t="inlineStr"><is><t> é_x000D_&amp;</t></is></c><c r="AB4"><v>1.2E1</v></c></row>
            </sheetData></worksheet>""",
    }
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)


@pytest.fixture
def workbooks(tmp_path):
    course = tmp_path / "term" / "cs 101"
    write_workbook(course / "Nested Loops-grades.xlsx")
    write_workbook(course / "Sets-grades.xlsx")
    (course / "Loops.txt").write_text("not a workbook")
    (course / "~$Loops-grades.xlsx").write_text("a lock file")
    return str(tmp_path / "term")


def test_workbooks_are_read_by_header_name(spark, workbooks):
    attempts = quizzes.read_attempts(spark, workbooks, "Loops")
    assert_rows(
        attempts.select(
            "course", "quiz", "row_no", "student_id", "time_taken", "grade", "q1", "q2"
        ),
        [
            (
                "cs 101",
                "Nested Loops",
                1,
                9007199254740993,
                "1 min 2 secs",
                2.5,
                None,
                None,
            ),
            ("cs 101", "Nested Loops", 2, None, None, None, None, None),
            ("cs 101", "Nested Loops", 3, 12, None, None, " é\r&", None),
        ],
    )


def test_jobs_run_on_workbook_directory(spark, workbooks, tmp_path):
    output = str(tmp_path / "out")
    quizzes.run_gradebooks(spark, workbooks, output)
    quizzes.run_pair_totals(spark, workbooks, "Sets", "Nested Loops", output)
    assert spark.read.parquet(f"{output}/gradebooks.parquet").count() == 8
    top_scorers = spark.read.parquet(f"{output}/top_scorers.parquet")
    assert_rows(
        top_scorers.select("student_id", "total_grade", "total_seconds"),
        [(9007199254740993, 5.0, 124)],
    )
