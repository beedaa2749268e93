"""Tests for baseball feature definitions, using small hand-written inputs."""

import pytest

from leadoff.features.batters import (
    compute_batter_rolling_rates,
    aggregate_batter_daily_stats,
)
from leadoff.features.halves import half_lines, unpivot_halves, build_inning_labels
from leadoff.features.identities import (
    resolve_team_names,
    with_override_pitcher_id,
    with_pitcher_id,
)
from leadoff.features.pitchers import pitcher_lines, with_lagged_pitcher_stats
from leadoff.features.pitches import with_event_flags, with_outing_date
from leadoff.features.teams import aggregate_team_daily_stats, with_lagged_offense
from leadoff.functions.events import EVENT_FLAGS, FEED_CODES, EventCodes
from leadoff.functions.halves import parse_half_inning_name
from leadoff.plans.schedule import (
    UnknownTeamError,
    asof_team_runs,
    team_name_resolution,
)
from leadoff.sources.schemas import (
    GAME_SCHEDULE,
    ID_OVERRIDES,
    LINESCORE_RESPONSES,
    PLAYERS,
    TEAMS,
)
from leadoff.sources.tables import create_small_dataframe
from tests.support import (
    assert_same_rows,
    parse_date,
    append_rows,
    make_pitch,
    pitches,
    values,
)


def test_event_codes_are_matched_exactly(spark):
    expected_flags = {
        None: (0, 0, 0, 0, 0, 0),
        "triple": (1, 0, 0, 1, 1, 3),
        "hit_by_pitch": (0, 1, 0, 0, 1, 0),
        "strikeout": (0, 0, 1, 1, 1, 0),
        "force_out": (0, 0, 0, 1, 1, 0),
        "sac_fly": (0, 0, 0, 0, 1, 0),
        "Single": (0, 0, 0, 0, 1, 0),
    }
    flagged_df = with_event_flags(
        pitches(spark, *[make_pitch(events=code) for code in expected_flags])
    )
    assert {
        row[0]: row[1:] for row in values(flagged_df, "events", *EVENT_FLAGS)
    } == expected_flags


def test_event_codes_can_be_overridden(spark):
    codes = EventCodes(**{**vars(FEED_CODES), "walks": ("walk", "intent_walk")})
    stats_df = aggregate_batter_daily_stats(
        pitches(spark, make_pitch(events="intent_walk")), codes
    )
    assert values(stats_df, "walks") == [(1,)]


def test_first_pitch_run_sets_label_but_not_score_delta(spark):
    home_run = make_pitch(events="home_run", runs=1, post_bat_score=1)
    halves = half_lines(
        pitches(spark, home_run, make_pitch(pitch_seq=2, post_bat_score=1))
    )
    assert values(halves, "label", "runs_1st") == [(1, 0)]


def test_starter_is_first_non_null_pitcher_in_pitch_order(spark):
    seq_pitcher_pairs = [(4, 1), (2, 9), (1, None), (2, 7), (3, 9)]
    halves = half_lines(
        pitches(
            spark, *[make_pitch(pitch_seq=n, pitcher=p) for n, p in seq_pitcher_pairs]
        )
    )
    assert values(halves, "pitcher") == [(7,)]


def test_doubleheader_yields_two_half_innings_and_one_daily_row(spark):
    doubleheader_df = pitches(
        spark, make_pitch(events="single"), make_pitch(game_pk=2, events="single")
    )
    assert values(half_lines(doubleheader_df), "hits") == [(1,), (1,)]
    assert values(aggregate_team_daily_stats(doubleheader_df), "team", "hits") == [
        ("AWY", 2)
    ]


def test_suspended_outing_aggregates_to_one_row_with_start_date(spark):
    start_date = parse_date("2024-05-04")
    resume_date = parse_date("2024-05-09")
    df = pitches(
        spark,
        make_pitch(game_date=start_date, post_bat_score=None),
        make_pitch(game_date=resume_date, pitch_seq=2, post_bat_score=None),
        make_pitch(game_date=resume_date, pitch_seq=3, pitcher=None),
        make_pitch(game_date=resume_date, pitch_seq=4, pitcher=11, batter=None),
    )
    columns = ("pitcher", "game_date_start", "batters_faced", "runs_allowed")
    assert values(pitcher_lines(df), *columns) == [
        (10, start_date, 1, 0),
        (11, resume_date, 0, 0),
    ]
    dates = values(with_outing_date(df), "pitch_seq", "game_date_start")
    assert dates == [(1, start_date), (2, start_date), (3, None), (4, resume_date)]


def test_strikeout_rate_is_mean_of_ratios(spark):
    games = [(1, 1, 2), (2, 1, 10), (3, 0, 0), (4, 9, 9)]
    columns = dict.fromkeys(["game_pk", "strikeouts", "batters_faced"], "int")
    stats_df = create_small_dataframe(spark, games, columns)
    placeholder_exprs = [
        f"0 AS {name}"
        for name in ("pitcher", "game_date_start", "hits_allowed", "walks")
    ]
    lagged_df = with_lagged_pitcher_stats(
        stats_df.selectExpr("*", *placeholder_exprs, "0 AS runs_allowed")
    )
    assert values(lagged_df, "game_pk", "k_pct") == [
        (1, None),
        (2, 0.5),
        (3, 0.3),
        (4, 0.3),
    ]


def test_slugging_is_null_for_batter_with_only_walks(spark):
    rates_df = compute_batter_rolling_rates(
        aggregate_batter_daily_stats(pitches(spark, make_pitch(events="walk")))
    )
    assert values(rates_df, "obp", "slg", "rolling_pa") == [(1, None, 1)]


def test_game_outcome_affects_only_later_lagged_features(spark):
    def compute_features(third_event: str):
        events = ["single", "walk", third_event, "field_out"]
        games = pitches(
            spark, *[make_pitch(game_pk=n, events=e) for n, e in enumerate(events, 1)]
        )
        return values(
            with_lagged_offense(half_lines(games)), "game_pk", "ops_team", "k_rolling7"
        )

    strikeout_features = compute_features("strikeout")
    home_run_features = compute_features("home_run")
    assert strikeout_features[:3] == home_run_features[:3]
    assert strikeout_features[3] != home_run_features[3]


def test_half_innings_are_paired_only_within_same_game(spark):
    columns = dict.fromkeys(["game_pk", "game_date", "sample_id", "x", "label"], "int")
    rows = [
        (1, 0, 3, 30, 0, "Bot"),
        (1, 0, 2, 20, 1, "Top"),
        (1, 0, 1, None, 0, "Top"),
        (2, 0, 4, 40, 1, "Bot"),
        (2, 0, 5, 50, 1, "top"),
        (3, 0, 6, 60, 0, "Top"),
        (3, 0, 7, 70, 1, "Bot"),
    ]
    halves = create_small_dataframe(spark, rows, {**columns, "inning_topbot": "string"})
    games = build_inning_labels(halves, ["x"], ["sample_id"])
    assert values(games, "game_pk", "top_x", "bot_x", "label") == [
        (1, None, 30, 0),
        (3, 60, 70, 1),
    ]
    unpivoted_df = unpivot_halves(games, ["x", "label"])
    assert_same_rows(
        unpivoted_df,
        halves.filter("sample_id IN (1, 3, 6, 7)").select(*unpivoted_df.columns),
    )


def test_parses_half_inning_name(spark):
    names = create_small_dataframe(
        spark, [("Bot_1st",), ("Mid_1st",), ("Top_1st",)], {"name": "string"}
    )
    assert [
        row[0] for row in names.select(parse_half_inning_name(names.name)).collect()
    ] == ["Bot", None, "Top"]


def test_pitcher_lookup_uses_last_word_as_surname_ignoring_case_and_whitespace(spark):
    # All names in this test are fictional.
    players = [(2, 0, "ana lu", "Ñez"), (1, 0, "Ana Lu", "ñez")]
    players += [(3, 0, "", "solo"), (4, 0, None, "solo")]
    expected = {
        "Ana Lu Ñez": (1, 2),
        " ANA\tLU  ÑEZ ": (1, 2),
        "Ana Lu Nez": (None, 0),
        "Ana Lu Ñez Jr.": (None, 0),
        "Solo": (None, 0),
        " ": (None, 0),
        None: (None, 0),
    }
    names = create_small_dataframe(spark, zip(expected), {"pitcher_name": "string"})
    resolved_df = with_pitcher_id(
        names, create_small_dataframe(spark, players, PLAYERS.columns)
    )
    assert {row[0]: row[1:] for row in resolved_df.collect()} == expected


def test_id_overrides_match_on_trimmed_lowercase_name(spark):
    overrides = create_small_dataframe(
        spark, [("bo ek", 8), ("bo ek", 5), ("Cy Ek", 6)], ID_OVERRIDES.columns
    )
    raw_names = ["\tBo Ek ", "Bo  Ek", "Cy Ek", None]
    names = create_small_dataframe(spark, zip(raw_names), {"pitcher_name": "string"})
    assert with_override_pitcher_id(names, overrides).collect() == [
        ("\tBo Ek ", "bo ek", 5)
    ]


def test_team_resolution_prefers_stricter_match_over_lower_id(spark):
    teams = [(1, " owls", "OW", None), (2, "Owls", "OWL", None), (3, "OWL", "X", None)]
    raw_names = ["Owls", "OWL", "OW", "OWLS\t", "Larks"]
    names = create_small_dataframe(spark, zip(raw_names), {"team_name": "string"})
    resolved_df = resolve_team_names(
        names, create_small_dataframe(spark, teams, TEAMS.columns)
    )
    assert values(resolved_df, "team_name", "matched_by", "team_id") == [
        ("Larks", "unknown", None),
        ("OW", "abbr", 1),
        ("OWL", "name", 3),
        ("OWLS\t", "search", 1),
        ("Owls", "name", 2),
    ]


def test_unknown_teams_raise_in_strict_mode(spark, tmp_path):
    append_rows(tmp_path, TEAMS, [{"team_id": 1, "team": "Owls", "team_abbr": "OWL"}])
    data_dir = append_rows(
        tmp_path, GAME_SCHEDULE, [{"home_name": "Owls", "away_name": "Larks"}]
    )
    with pytest.raises(UnknownTeamError, match="Larks"):
        team_name_resolution(spark, data_dir, strict=True)


def test_missing_linescore_reduces_sample_size_and_self_matchup_counts_once(
    spark, tmp_path
):
    game = {"status": "Final", "home_id": 7, "away_id": 7}
    schedule = [
        {"game_id": n, "game_date": parse_date(f"2025-05-{n:02d}"), **game}
        for n in range(1, 13)
    ]
    payload = '{"innings": [{"home": {"runs": %d}, "away": {"runs": 99}}]}'
    responses = [
        {"response_id": n, "game_id": n, "payload": payload % n} for n in range(1, 13)
    ]
    del responses[10]
    append_rows(tmp_path, GAME_SCHEDULE, schedule)
    runs = asof_team_runs(spark, append_rows(tmp_path, LINESCORE_RESPONSES, responses))
    first, *_, last = values(
        runs, "game_date", "n_games", "n_linescores", "runs_rolling10_team"
    )
    assert first[1:] == (0, 0, None)
    assert last[1:] == (10, 9, 6)
