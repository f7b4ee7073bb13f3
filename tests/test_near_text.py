"""The join of misspelled texts finds every pair that a comparison of all with all finds."""

import random

from playmart.operators.near_text import join_near
from playmart.plans import suggestions
from playmart.sources import tables
from tests.helpers import data_dir


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_every_near_pair_is_found(spark):
    # Made-up names: short ones, accents, and one artist who has half of all titles.
    rng = random.Random(8)
    word = lambda most: "".join(rng.choice("abé日 ") for _ in range(rng.randrange(most)))
    songs = list({(rng.choice(["hot name", word(6)]), word(7)) for _ in range(250)})
    plays = [*{(rng.choice(["hot name", "hat name", word(6)]), word(7)) for _ in range(250)}, (None, "a"), ("a", None)]
    left, right = spark.createDataFrame(plays, "artist string, song string"), spark.createDataFrame(songs, "name string, title string")
    for edits in (0, 1, 2, 3):
        got = join_near(left, right, [("artist", "name"), ("song", "title")], edits).collect()
        expected = [(a, s, n, t, d) for a, s in plays if None not in (a, s) for n, t in songs
                    if (d := distance(a, n) + distance(s, t)) <= edits]
        assert sorted(map(tuple, got)) == sorted(expected)


def test_misspelled_plays_of_the_month(spark):
    folder = data_dir("sf0.001")
    plays, songs = suggestions.month_plays(tables.listen_events(spark, folder)), tables.song_catalog(spark, folder)
    catalog = {(r.artist_name, r.title, r.song_id, r.artist_id) for r in songs.collect()}
    exact, expected = {c[:2] for c in catalog}, {}
    for artist, song, n in suggestions.missing_pairs(plays, songs).collect():
        assert (artist, song) not in exact
        for name, title, song_id, artist_id in catalog:
            if song_id != "None" and abs(len(artist) - len(name)) + abs(len(song) - len(title)) <= 2:
                edits = distance(artist, name) + distance(song, title)
                if edits <= 2:
                    key = (artist, song, song_id, artist_id)
                    expected[key] = (min(edits, expected.get(key, (9,))[0]), n)
    got = suggestions.link_misspelled_plays(spark, folder)
    assert got.columns == ["artist", "song", "song_id", "artist_id", "edits", "plays"]
    assert {tuple(r[:4]): tuple(r[4:]) for r in got.collect()} == expected
