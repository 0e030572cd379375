"""Find each thread's best-scoring match on the same day without scoring every pair.

Fixtures are grouped by day and competition into *buckets* (`shelves`) with deduplicated team names.
A thread is compared once with each relevant name in a candidate bucket, however many fixtures share
that name. Only the bucket's best fixture is then scored against the thread's long body text.

1. A q-gram index over the rare words in the day's distinct names finds the buckets that each title
   mentions, tolerating typos. The best fixture among them sets the thread's minimum score, `floor`.
2. Any other bucket shares at most common words with the title, so a few coarse features bound its
   scores, which resolves most threads. The rest are cogrouped with the day's buckets in blocks,
   where `screen` prunes all but the few buckets that could beat both `floor` and each other. Only
   this step scales with a day's thread count times its name count.

The upper bounds never underestimate a score, so the result equals that of an all-pairs comparison.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    collect_list,
    explode,
    expr,
    greatest,
    length,
    lit,
    size,
    struct,
    zeroifnull,
)

from touchline.functions.similarity import word_set_ratio_of_each
from touchline.linking import scoring, screen
from touchline.linking.profiles import (
    BUCKET_KEY,
    build_fixture_buckets,
    build_thread_profiles,
)
from touchline.operators.frames import measure
from touchline.operators.joins import lookup_join, disable_broadcast
from touchline.operators.keyed import get_earliest_per_key
from touchline.operators.qgrams import (
    GRAM_LENGTH,
    find_closest_words,
    build_qgram_index,
)
from touchline.session import get_task_count
from touchline.sources.scratch import materialize, materialize_all

# For step 2, a day's buckets are salted into shards (`aisle`) and its threads into batches
# (`queue`), with these approximate size limits. A task holds one shard and one batch at a time.
AISLE_SHELVES = 10_000
FIXTURES_PER_SHARD = 20_000
QUEUE_THREADS = 400

_COMPETITION_NAMES = "array(competition) || aliases"


@dataclass(frozen=True)
class SearchStages:
    """Intermediate results of the search.

    Holds the thread `profiles`, the candidate thread-bucket pairs (`visits`), the pairs with team
    names to compare (`with_names`), their scores (`scored`) and the prefilter output (`screened`).
    """

    profiles: DataFrame
    visits: DataFrame
    with_names: DataFrame
    scored: DataFrame
    screened: DataFrame

    def links(self) -> DataFrame:
        """Return each thread's best match, as described in `find_best_matches`."""
        score = F.round("match_score", scoring.SCORE_DECIMALS)
        above_threshold = self.scored.filter(score > scoring.THRESHOLD)
        best = get_earliest_per_key(
            above_threshold, ["thread_id"], [-score, "match_id"]
        )
        threads = self.profiles.selectExpr("thread_id", "day AS thread_date")
        return threads.join(disable_broadcast(best), "thread_id", "left")

    def effort(self) -> dict[str, int]:
        """Count comparisons with team names (`teams`) and competitions (`titles`, `bodies`)."""
        team_count = expr("zeroifnull(sum(size(array_compact(names))))")
        counts = {"titles": self.visits.count(), "bodies": self.scored.count()}
        text_counts = {
            name: zeroifnull(F.sum(name)) + count for name, count in counts.items()
        }
        return measure(self.with_names, teams=team_count) | measure(
            self.screened, **text_counts
        )


def find_best_matches(
    threads: DataFrame,
    matches: DataFrame,
    aliases: DataFrame | None = None,
    exact_from: float = scoring.THRESHOLD,
) -> DataFrame:
    """Return each thread's best match as `thread_id`, `thread_date`, `match_id` and `match_score`.

    The last two columns are null for unmatched threads. `threads` holds the current thread records;
    those without a positive creation time are dropped. Raising `exact_from` avoids most comparisons
    on high-volume days: all links with at least that score are still found, but lower-scoring ones
    only if the title mentions a team or the competition's canonical name.
    """
    return search_candidates(threads, matches, aliases, exact_from).links()


def search_candidates(
    threads: DataFrame,
    matches: DataFrame,
    aliases: DataFrame | None = None,
    exact_from: float = scoring.THRESHOLD,
) -> SearchStages:
    """Run both search steps of `find_best_matches` and return the intermediate results."""
    profiles, buckets = materialize_all(
        build_thread_profiles(threads), build_fixture_buckets(matches, aliases)
    )
    titles = profiles.drop("body")
    threshold = lit(scoring.THRESHOLD)
    index_pairs = materialize(_find_candidates_by_rare_words(titles, buckets))
    with_titles = index_pairs.join(disable_broadcast(titles.drop("day")), "thread_id")
    first_pass = _select_candidate_names(
        _enrich_candidate_pairs(with_titles, buckets).withColumn("floor", threshold)
    )
    first_scores = materialize(_score_candidates(first_pass, profiles))

    visited = index_pairs.select(
        "thread_id", struct("competition", "part").alias("shelf")
    )
    first_summary = (
        first_scores.unionByName(visited, allowMissingColumns=True)
        .groupBy("thread_id")
        .agg(F.max("match_score").alias("best"), collect_list("shelf").alias("visited"))
    )
    min_score = greatest("best", lit(float(exact_from)))
    with_min_score = profiles.join(
        disable_broadcast(first_summary), "thread_id", "left"
    ).withColumns({"floor": min_score, "best": greatest("best", threshold)})
    prefiltered = materialize(_prefilter_buckets(with_min_score, buckets))
    # Threads with candidates carry their text columns, which avoids reshuffling all other threads.
    unresolved = prefiltered.filter("size(rivals) > 0")
    extra_pairs = unresolved.selectExpr(
        "* EXCEPT (body, rivals)", "inline(array_distinct(rivals))"
    )
    second_pass = _select_candidate_names(_enrich_candidate_pairs(extra_pairs, buckets))
    texts = unresolved.select("thread_id", "title", "body").dropDuplicates(
        ["thread_id"]
    )
    pairs = index_pairs.union(extra_pairs[index_pairs.columns])
    scored = first_scores.union(_score_candidates(second_pass, texts))
    return SearchStages(
        profiles, pairs, first_pass.union(second_pass), scored, prefiltered
    )


def _find_candidates_by_rare_words(titles: DataFrame, buckets: DataFrame) -> DataFrame:
    """Pair each thread with buckets whose rare words match a title word, exactly or fuzzily."""
    postings = buckets.select(*BUCKET_KEY, explode("rare_words").alias("word"))
    title_words = titles.selectExpr(
        "thread_id", "day", "explode(split(clean_title, ' ')) AS seen"
    )
    title_words = title_words.filter(length("seen") >= GRAM_LENGTH)
    closest = find_closest_words(
        title_words, build_qgram_index(postings, ["day"]), ["day"]
    )
    word_buckets = closest.join(disable_broadcast(postings), ["day", "word"])
    mentions = lookup_join(
        title_words, disable_broadcast(word_buckets), ["day", "seen"]
    )
    return mentions.select("thread_id", *BUCKET_KEY).distinct()


def _enrich_candidate_pairs(pairs: DataFrame, buckets: DataFrame) -> DataFrame:
    """Join bucket features onto each pair and add the title's competition score as `in_title`."""
    return pairs.join(disable_broadcast(buckets), BUCKET_KEY).withColumn(
        "in_title", scoring.competition_mention_score("title")
    )


def _prefilter_buckets(threads: DataFrame, buckets: DataFrame) -> DataFrame:
    """Apply `screen.rival_shelves` to every combination of thread batch and bucket shard per day.

    Buckets are exploded to one row per competition name. A single upper bound across all of the
    day's buckets is checked first, which alone filters out most threads.
    """
    common_words = "array_except(split(team.words, ' '), rare_words)"
    common_ratio = scoring.subsequence_ratio(
        f"length(array_join({common_words}, ' '))", "team.length"
    )
    both_teams = "teams[own.longer].words || ' ' || teams[own.shorter].words"
    bucket_features = buckets.selectExpr(
        "*",
        "array_max(teams.length) AS longest",
        f"array_max(transform(teams, team -> {common_ratio})) AS common_share",
        # The index can only miss a "vs" pattern if neither team name is indexed.
        f"exists(fixtures, own -> NOT arrays_overlap(split({both_teams}, ' '), rare_words)) AS may_pair",
    )
    name_count = expr(f"size({_COMPETITION_NAMES})")
    shard_estimates = (
        F.sum(name_count) / AISLE_SHELVES,
        F.sum(name_count * size("fixtures")) / FIXTURES_PER_SHARD,
    )
    daily_stats = bucket_features.groupBy("day").agg(
        ceil(greatest(*shard_estimates)).alias("aisles"),
        *(
            F.max(feature).alias(feature)
            for feature in ("longest", "common_share", "may_pair")
        ),
    )
    # Both broadcast tables have one row per date, so they stay small.
    unresolved = materialize(
        threads.join(broadcast(daily_stats), "day")
        .filter(_can_improve_score())
        .select(*screen.THREAD_COLUMNS, "day", "floor", "best", "aisles")
    )
    batch_count = ceil(F.count("*") / QUEUE_THREADS).alias("queues")
    salt_counts = broadcast(unresolved.groupBy("day", "aisles").agg(batch_count))
    salted_threads = unresolved.join(salt_counts, ["day", "aisles"]).selectExpr(
        "*",
        "pmod(xxhash64(thread_id), queues) AS queue",
        "explode(sequence(0L, aisles - 1)) AS aisle",
    )
    exploded_buckets = bucket_features.selectExpr(
        "*", f"explode({_COMPETITION_NAMES}) AS name"
    )
    salted_buckets = exploded_buckets.join(salt_counts, "day").selectExpr(
        *screen.BUCKET_COLUMNS,
        "day",
        "pmod(xxhash64(competition, part), aisles) AS aisle",
        "explode(sequence(0L, queues - 1)) AS queue",
    )
    blocks = _group_by_block(salted_threads).cogroup(_group_by_block(salted_buckets))
    return blocks.applyInArrow(screen.rival_shelves, screen.PREFILTER_SCHEMA)


def _can_improve_score() -> str:
    team_bound = f"greatest({scoring.subsequence_ratio('longest', 'title_words_length')}, common_share)"
    bonus = scoring.bonus("posted_scores != ''", "may_pair")
    return _at_least(
        scoring.score(f"2 * {team_bound}", "50 + 50 * sign(body_length)", bonus),
        "floor",
    )


def _select_candidate_names(pairs: DataFrame) -> DataFrame:
    """Keep the pairs with team `names` to compare; pruned names are null in that array.

    The team score plus bonuses must reach a cutoff, `bar`: the greater of what `floor` requires and
    the guaranteed score of any fixture whose teams both share words with the title. A name is kept
    if it could reach the cutoff with one of its opponents and the bucket's best bonus.
    """
    competition_bound = f"IF(size(aliases) > 0, 100, (in_title + {scoring.mention_upper_bound('body')}) / 2)"
    overlapping = (
        "filter(fixtures, own -> assured[own.longer] > 0 AND assured[own.shorter] > 0)"
    )
    lower_bound = (
        f"array_max(transform({overlapping}, own -> {_partial_score_sql('assured')}))"
    )
    cutoff = f"greatest(floor - ({scoring.score('0', competition_bound, '0')}), {lower_bound})"
    best_bonus = scoring.bonus(
        "exists(scorelines, goals -> contains(posted_scores, goals))",
        "exists(teams, team -> contains(clean_title, team.name || ' v'))",
    )
    word_ratio = scoring.shared_words_ratio("team")
    letter_bound = scoring.letter_overlap_upper_bound("team")
    upper_bounds = (
        f"zip_with(teams, assured, (team, sure) -> greatest(sure, {letter_bound}))"
    )
    team_indices = "array_union(hopeful.longer, hopeful.shorter)"
    names = "transform(teams, (team, place) -> IF(array_contains(wanted, place), team.words, NULL))"
    thread_cols = "thread_id", "clean_title", "title_words", "posted_scores", "in_title"
    pair_cols = *thread_cols, "competition", "aliases", "teams"
    return (
        pairs.selectExpr("*", f"transform(teams, team -> {word_ratio}) AS assured")
        .selectExpr(
            "*",
            _evaluate_once_sql(
                bar=cutoff, best_bonus=best_bonus, ceilings=upper_bounds
            ),
        )
        .selectExpr("*", f"{_viable_fixtures_sql('ceilings')} AS hopeful")
        .selectExpr(
            "*", _evaluate_once_sql(fixtures_left="hopeful", wanted=team_indices)
        )
        .filter("size(wanted) > 0")
        .selectExpr(
            *pair_cols,
            "fixtures_left AS fixtures",
            "bar",
            "best_bonus",
            f"{names} AS names",
        )
    )


def _score_candidates(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Fully score each pair's best fixture per competition name, if it reaches the `bar` cutoff.

    Team scores are cheaper, so they are computed before the thread body is joined.
    """
    partial_score = _partial_score_sql("ratios")
    sort_key = f"struct(-round({partial_score}, {scoring.SCORE_DECIMALS}), own.match_id, {partial_score} AS so_far)"
    best = f"array_min(transform({_viable_fixtures_sql('ratios')}, own -> {sort_key}))"
    score = scoring.score(
        "0", "(IF(number = 0, in_title, by_alias) + in_body) / 2", "best.so_far"
    )
    return (
        pairs.withColumn("ratios", word_set_ratio_of_each("names", "title_words"))
        .selectExpr("*", _evaluate_once_sql(best=best))
        .filter(_at_least("best.so_far", "bar"))
        .selectExpr("thread_id", f"{_COMPETITION_NAMES} AS names", "in_title", "best")
        .join(
            disable_broadcast(profiles.select("thread_id", "title", "body")),
            "thread_id",
        )
        .selectExpr("*", "posexplode(names) AS (number, competition)")
        # The title has already been scored against the canonical competition name.
        .withColumn("title", expr("IF(number = 0, '', title)"))
        .withColumns(
            {
                "by_alias": scoring.competition_mention_score("title"),
                "in_body": scoring.competition_mention_score("body"),
            }
        )
        .selectExpr("thread_id", "best.match_id", f"{score} AS match_score")
    )


def _viable_fixtures_sql(ratios: str) -> str:
    """Build SQL for the fixtures that reach `bar`, given the teams' `ratios` and the best bonus."""
    upper_bound = scoring.score(
        f"{ratios}[own.longer] + {ratios}[own.shorter]", "0", "best_bonus"
    )
    return f"filter(fixtures, own -> {_at_least(upper_bound, 'bar')})"


def _partial_score_sql(ratios: str) -> str:
    """Build SQL for the score of the fixture `own`, excluding the competition score."""
    names = (f"teams[own.{side}].name" for side in ("longer", "shorter"))
    bonus = scoring.bonus(
        scoring.mentions_scoreline("own"), scoring.has_versus_pattern(*names)
    )
    return scoring.score(f"{ratios}[own.longer] + {ratios}[own.shorter]", "0", bonus)


def _evaluate_once_sql(**columns: str) -> str:
    """Wrap new columns in a generator so the optimizer does not inline them into every use."""
    fields = ", ".join(f"{value} AS {name}" for name, value in columns.items())
    return f"inline(array(struct({fields})))"


def _at_least(score: str, bound: str) -> str:
    return f"{score} >= {bound} - 2e-{scoring.SCORE_DECIMALS}"


def _group_by_block(rows: DataFrame) -> GroupedData:
    """Group by block, repartitioning explicitly because blocks are small but compute-heavy."""
    block_key = "day", "aisle", "queue"
    return rows.repartition(get_task_count(rows.sparkSession), *block_key).groupBy(
        *block_key
    )
