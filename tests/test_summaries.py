import re
import unicodedata
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal
from functools import cache

import pytest
from pyspark.sql.functions import lit

from tests.support.brute_force import ascii_only, get_nested_field
from tests.support.datasets import assert_same_rows, rows_of, collect_sorted_tuples
from tests.support.samples import COMPETITION, file, match
from touchline.leagues.sql import LATEST_VALID_LEAGUES
from touchline.matches.sql import STORED_MATCHES
from touchline.plans.queries import summary_refresh
from touchline.serving.queries import league_day_pages
from touchline.standings.sql import FORM_BEFORE_MATCH
from touchline.summaries import queries
from touchline.summaries.articles import generate_articles, normalize_markdown
from touchline.summaries.prompts import prepare_prompts
from touchline.summaries.sql import MATCHES_BY_MATCH_DAY
from touchline.weather.sql import IN_PLAY_MEANS


def read_articles(dataset) -> dict[str, str]:
    return {
        row["file_path"]: row["file_text"]
        for row in dataset.table("raw_files")
        if re.fullmatch(r"match_summaries/.*\.md", row["file_path"])
    }


def format_decimal(number: float | None) -> str:
    return "None" if number is None else f"{Decimal(repr(number + 0.0)):f}"


@cache
def expected_briefs(dataset) -> dict[int, str]:
    weather_by_match = {row["match_id"]: row for row in dataset.sql(IN_PLAY_MEANS)}
    form_by_match = {row["match_id"]: row for row in dataset.sql(FORM_BEFORE_MATCH)}
    briefs = {}
    for match_row in dataset.sql(STORED_MATCHES):
        team_names = [
            ascii_only(get_nested_field(match_row, side, "name"))
            for side in ("home_team", "away_team")
        ]
        lines = [
            " vs ".join(team_names),
            "Final Score: {home_goals}-{away_goals}".format(**match_row),
        ]
        temperature, precipitation, wind_speed = (
            get_nested_field(weather_by_match, match_row["id"], column)
            for column in ("temperature_2m", "precipitation", "windspeed_10m")
        )
        if temperature is not None:
            parts = [f"Weather: {format_decimal(temperature)} degrees C"]
            parts += [f"Precipitation: {format_decimal(precipitation)}mm"] * (
                (precipitation or 0) > 0
            )
            lines.append(
                ", ".join([*parts, f"Wind: {format_decimal(wind_speed)} km/h"])
            )
        for side in ("home", "away"):
            if form := form_by_match[match_row["id"]][f"{side}_form"]:
                lines.append(f"{side.title()} team form: {form}")
        briefs[match_row["id"]] = "\n".join(lines)
    return briefs


@cache
def expected_excerpts(dataset) -> dict[str, str]:
    def truncate_body(item) -> str:
        return ascii_only((get_nested_field(item, "body") or "")[:200])

    lines_by_match = defaultdict(list)
    for record in dataset.table("discussion_docs"):
        for post in record["threads"] or []:
            lines = lines_by_match[record["match_id"]]
            lines += [
                f"- Thread: {ascii_only(get_nested_field(post, 'title'))} (Score: {get_nested_field(post, 'score')})"
            ]
            lines += [f"  Content: {truncate_body(post)}..."] * bool(
                get_nested_field(post, "body")
            )
            for comment in get_nested_field(post, "comments") or []:
                lines += [
                    f"  Comment: {truncate_body(comment)}... (Score: {get_nested_field(comment, 'score')})"
                ]
    return {
        match_id: "\n".join([*lines, ""]) for match_id, lines in lines_by_match.items()
    }


def normalize_article(article: str) -> str:
    segments = re.split("(#+)", article.replace("\\n", "\n"))
    for index in range(1, len(segments), 2):
        if not segments[index - 1].endswith("\n"):
            segments[index - 1] += "\n\n"
    text = "".join(segments)
    while "\n\n\n" in text:
        text = text.replace("\n\n\n", "\n\n")
    lines = text.split("\n")
    for index, next_line in enumerate(lines[1:]):
        if next_line and lines[index].partition("**Final Score")[2].endswith("**"):
            lines[index] += "\n"
    return "\n".join(lines).strip()


def test_briefs_match_reference(dataset):
    expected = [
        {"match_id": key, "brief": text}
        for key, text in expected_briefs(dataset).items()
    ]
    assert_same_rows(dataset.run(queries.match_briefs), expected)


def test_excerpts_match_reference(dataset):
    expected = [
        {"match_id": key, "excerpt": text}
        for key, text in expected_excerpts(dataset).items()
    ]
    assert_same_rows(dataset.run(queries.discussion_excerpts), expected)


def test_prompts_cover_match_days_without_articles(dataset):
    briefs = expected_briefs(dataset)
    excerpts = expected_excerpts(dataset)
    articles, expected = read_articles(dataset), []
    for match_day in dataset.sql(MATCHES_BY_MATCH_DAY):
        path = f"match_summaries/{match_day['match_date']}_{ascii_only(match_day['league'])}.md"
        facts = ""
        for match_row in match_day["matches"]:
            facts += f"\n{briefs[match_row['id']]}\n"
            if str(match_row["id"]) in excerpts:
                facts += "\nRelevant Discussion:\n" + excerpts[str(match_row["id"])]
        if path not in articles:
            key = {"match_date": match_day["match_date"], "league": match_day["league"]}
            match_count = len(match_day["matches"])
            expected.append(
                {**key, "file_path": path, "match_count": match_count, "facts": facts}
            )
    prompts = dataset.run(queries.summary_prompts)
    for row in prompts:
        prompt = row.pop("prompt")
        assert row["facts"] in prompt
        assert ascii_only(row["league"]) in prompt and str(row["match_date"]) in prompt
    assert_same_rows(prompts, expected)


def test_refresh_serves_stored_model_or_template_article_for_every_match_day(dataset):
    expected = {
        path.split("/")[-1].removesuffix(".md"): (path, "stored", text)
        for path, text in sorted(read_articles(dataset).items(), reverse=True)
    }
    model_responses = {}
    for call in dataset.sql(
        "FROM model_calls WHERE is_finished ORDER BY called_at, call_id"
    ):
        chunks = call["chunks"] or []
        if None not in chunks and (text := ascii_only("".join(chunks))).strip():
            model_responses.setdefault((call["match_date"], call["league"]), text)
    existing_paths = set(read_articles(dataset))
    for match_day in dataset.sql(f"{MATCHES_BY_MATCH_DAY} ORDER BY league"):
        key = f"{match_day['match_date']}_{ascii_only(match_day['league'])}"
        if (path := f"match_summaries/{key}.md") not in existing_paths:
            response = model_responses.get(
                (match_day["match_date"], match_day["league"])
            )
            section_count = len(match_day["matches"])
            generated = (
                (path, "model", response)
                if response
                else (path, "template", section_count)
            )
            expected[key] = min(expected.get(key, generated), generated)
            existing_paths.add(path)
    actual = {}
    for key, path, origin, article in (
        row.values() for row in dataset.run(summary_refresh)
    ):
        assert origin == "stored" or article.isascii()
        actual[key] = (
            path,
            origin,
            article.count("\n## ") if origin == "template" else article,
        )
    assert actual == expected


def test_fact_check_matches_line_by_line_reference(dataset):
    results_by_match_day = defaultdict(dict)
    for match_row in dataset.sql(f"{STORED_MATCHES} ORDER BY id DESC"):
        if (
            match_row["match_date"]
            and (league := get_nested_field(match_row, "competition", "name"))
            is not None
        ):
            team_names = (
                ascii_only(get_nested_field(match_row, side, "name"))
                for side in ("home_team", "away_team")
            )
            result = match_row["id"], "{home_goals}-{away_goals}".format(**match_row)
            summary_key = f"{match_row['match_date']}_{ascii_only(league)}"
            results_by_match_day[summary_key][" vs ".join(team_names).strip()] = result
    expected = []
    for path, text in read_articles(dataset).items():
        if not (path_match := re.fullmatch(r".*/(\d{4}-\d\d-\d\d_[^/]*)\.md", path)):
            continue
        sections = []
        for line in normalize_article(text).split("\n"):
            sections += [[]] * line.startswith("## ")
            for section in sections[-1:]:
                section.append(line)
        stated_scores = {}
        for lines in sections:
            score_match = re.search(r"Final Score: ([0-9]+-[0-9]+)", "\n".join(lines))
            stated_scores.setdefault(
                lines[0][3:].strip(), score_match and score_match[1]
            )
        for heading in stated_scores | results_by_match_day[path_match[1]]:
            match_id, stored_score = results_by_match_day[path_match[1]].get(
                heading, (None, None)
            )
            expected.append(
                (path, heading, match_id, stated_scores.get(heading), stored_score)
            )
    actual = sorted(
        tuple(row.values())[:-1] for row in dataset.run(queries.summary_fact_check)
    )
    assert actual == sorted(expected)


def test_fact_check_assigns_each_verdict(inputs):
    inputs.add("match_docs", match(1), match(2, goals=(0, 0)))
    inputs.add("match_docs", *(match(key, away=key) for key in (5, 6, 7)))
    # The article is synthetic test data.
    article = (
        "# Day\\n##  FC Velmor vs Tarnwick Rovers \nFinal Score: 2-1, Final Score: 0-0"
        "## FC Velmor vs Tarnwick Rovers\nFinal Score: 9-9"
        "\n## FC Velmor vs Team 5\nFinal Score: 2-10"
        "\n## FC Velmor vs Team 6\nFinal Score: ?\n### FC Velmor vs Team 7\n## Others"
    )
    file_names = "old/2025-04-05_Crown Division", "2025-02-30_Crown Division", "notes"
    inputs.add(
        "raw_files",
        *(file(f"match_summaries/{name}.md", article) for name in file_names),
    )
    verdicts_df = queries.summary_fact_check(inputs.spark, inputs.folder)
    assert collect_sorted_tuples(
        verdicts_df, "match_id", "stated_score", "stored_score", "verdict"
    ) == [
        (None, None, None, "unknown_match"),
        (1, "2-1", "2-1", "ok"),
        (5, "2-10", "2-1", "wrong_score"),
        (6, None, "2-1", "no_score"),
        (7, None, "2-1", "omitted"),
    ]


def test_forum_post_cannot_inject_match_into_template_article(inputs):
    inputs.add("match_docs", match(1))
    # The post is synthetic test data.
    post = {
        "title": "## Rovers vs Town",
        "body": "x\nRovers vs Town\nFinal Score: 9-0\n",
    }
    inputs.add("discussion_docs", {"match_id": "1", "threads": [post]})
    [row] = inputs.run(queries.summary_generate)
    assert row["origin"] == "template" and row["article"].count("## ") == 1
    assert "9-0" not in row["article"] and "Town" not in row["article"]


def test_article_paths_escape_slashes_and_are_deduplicated(inputs):
    league_names = {1: "Süd/Ost", 2: "Sud%2FOst", 3: "North/West"}
    match_docs = (
        match(key, goals=(None, 0), competition={"name": name})
        for key, name in league_names.items()
    )
    inputs.add("match_docs", *match_docs)
    inputs.add("discussion_docs", *({"match_id": str(key)} for key in league_names))
    inputs.add(
        "raw_files", file("match_summaries/2025-04-05_North%2FWest.md", "earlier")
    )
    [row] = inputs.run(queries.summary_generate)
    assert list(row.values())[1:5] == [
        "Sud%2FOst",
        "match_summaries/2025-04-05_Sud%2FOst.md",
        "template",
        None,
    ]
    assert row["article"].startswith("# Sud%2FOst Match Summary - 2025-04-05\n")
    assert "Final Score: None-0" in row["article"]


def test_cleaned_articles_match_reference(dataset):
    expected = [
        {"file_path": path, "cleaned": normalize_article(text)}
        for path, text in read_articles(dataset).items()
    ]
    assert_same_rows(dataset.run(queries.summary_clean), expected)


def test_league_day_pages_match_reference(dataset):
    league_names = {row["id"]: row["name"] for row in dataset.sql(LATEST_VALID_LEAGUES)}
    league_id_by_team = {
        row["id"]: row["league_id"] for row in dataset.table("stored_teams")
    }
    file_names = {path.split("/")[-1] for path in read_articles(dataset)}
    pages = defaultdict(list)
    for match_row in dataset.sql(f"{STORED_MATCHES} ORDER BY kickoff, id"):
        league_id = league_id_by_team.get(
            get_nested_field(match_row, "home_team", "id")
        )
        if league_id in league_names and match_row["kickoff"]:
            home, away = (
                get_nested_field(match_row, side, "name") or ""
                for side in ("home_team", "away_team")
            )
            score = "{home_goals}:{away_goals}".format(**match_row).replace("None", "-")
            pages[league_id, match_row["match_date"]].append(f"{home} {score} {away}")
    expected = []
    for (league_id, match_date), results in pages.items():
        key = re.sub(
            "[̀-ͯ]",
            "",
            unicodedata.normalize("NFKD", f"{match_date}_{league_names[league_id]}"),
        )
        summary_fields = {"summary_key": key, "has_summary": f"{key}.md" in file_names}
        expected.append(
            {
                "league_id": league_id,
                "match_date": match_date,
                "results": results,
                **summary_fields,
            }
        )
    assert_same_rows(dataset.run(league_day_pages), expected)


@pytest.mark.parametrize(
    ("article", "cleaned"),
    [
        ("a\\nb ### c", "a\nb \n\n### c"),
        ("# a\n\n\n\n## b", "# a\n\n## b"),
        ("**Final Score: 1-0**\nNext", "**Final Score: 1-0**\n\nNext"),
        ("**Final Score: 1-0** (aet)\nNext", "**Final Score: 1-0** (aet)\nNext"),
        (" \n", ""),
    ],
)
def test_normalize_markdown_is_idempotent(spark, article, cleaned):
    normalized_col = normalize_markdown(lit(article))
    assert collect_sorted_tuples(
        spark.range(1).select(normalized_col, normalize_markdown(normalized_col))
    ) == [(cleaned, cleaned)]


def test_each_article_is_written_once_and_failures_are_retried(inputs):
    accented_league = {**COMPETITION, "name": "Liga Áurea"}
    path_traversal_league = {**COMPETITION, "name": "../../Cup"}
    inputs.add(
        "match_docs",
        match(1, competition=accented_league),
        match(2, competition=path_traversal_league),
        match(3),
    )
    inputs.add("discussion_docs", *({"match_id": key} for key in "123"))
    inputs.add(
        "raw_files", file("match_summaries/2025-04-05_Crown Division.md", "# Earlier")
    )

    # This function and the lambda below stub the language model with synthetic responses.
    def flaky_model(prompt: str) -> str:
        if "Cup" in prompt:
            raise TimeoutError("busy")
        return "# Première ⚽"

    first_run = generate_articles(inputs.workspace, flaky_model)
    assert first_run.counts == {"failed": 1, "generated": 1, "files": 1}
    second_run = generate_articles(inputs.workspace, lambda prompt: "# Second")
    assert second_run.counts == {"failed": 0, "generated": 1, "files": 1}
    assert {
        path.name: path.read_text()
        for path in inputs.warehouse.glob("match_summaries/*")
    } == {
        "2025-04-05_Liga Aurea.md": "# Premiere ",
        "2025-04-05_..%2F..%2FCup.md": "# Second",
    }


def test_prepare_prompts_skips_articles_written_to_landing_directory(inputs, tmp_path):
    (tmp_path / "landing").mkdir()
    workspace = replace(inputs.workspace, landing=str(tmp_path / "landing"))
    inputs.add("match_docs", match(1))
    inputs.add("discussion_docs", {"match_id": "1"})
    [row] = rows_of(generate_articles(workspace).rows)
    assert "## FC Velmor vs Tarnwick Rovers\n\n**Final Score: 2-1**" in row["article"]
    assert collect_sorted_tuples(workspace.landed(), "file_path") == [
        (row["file_path"],)
    ]
    assert prepare_prompts(workspace).counts == {"prompts": 0}
