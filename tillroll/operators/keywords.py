"""Title words: the cleaned vocabulary and whole-word matches of titles.

Two definitions of a word are in play, on purpose:

* the vocabulary splits titles at spaces and slashes and keeps only ASCII
  letters and digits of each lower-cased piece ("You're" -> "youre");
* a title *holds* a word when the word appears in it as a whole word,
  ignoring case, not followed by an apostrophe ("love" is in "Self-Love" but
  not in "Love's").

Matching is an equi-join, not a regular-expression join of every word with
every title: each title is cut into its maximal runs of word characters
(letters of any script, decimal digits, underscore), a run keeps a following
apostrophe so that it can equal no vocabulary word, and the distinct runs are
joined to the vocabulary on equality.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words left out of the title vocabulary, the empty word first.
STOP_WORDS = ("", "the", "of", "a", "in", "to", "no", "on", "do", "de", "and", "for", "o", "it",
              "da", "is", "be", "all", "2", "e", "pt", "from", "with")

# Where titles are split for the vocabulary, and what a vocabulary word keeps.
SPLIT_PATTERN = "[ /]"
NOT_KEPT_PATTERN = "[^a-zA-Z0-9 ]"

# A run of word characters, with the apostrophe that may follow it.
WORD_RUN_PATTERN = "[\\p{L}\\p{Nd}_]+'?"


def title_vocabulary(track: DataFrame, min_count: int = 25,
                     stop_words: Iterable[str] = STOP_WORDS) -> DataFrame:
    """Cleaned title words outside the stop list occurring at least ``min_count`` times.

    Columns: ``words_in_tracks``, ``words_counted`` (occurrences over all track
    rows, sold or not, repeats within a title included).
    """
    pieces = track.select(F.explode(F.split(F.col("name"), SPLIT_PATTERN, -1)).alias("piece"))
    words = pieces.select(F.regexp_replace(F.lower("piece"), NOT_KEPT_PATTERN, "").alias("words_in_tracks"))
    return (words.filter(~F.col("words_in_tracks").isin(list(stop_words)))
            .groupBy("words_in_tracks").agg(F.count(F.lit(1)).alias("words_counted"))
            .filter(F.col("words_counted") >= min_count))


def title_word_runs(track: DataFrame) -> DataFrame:
    """One row per track and distinct word run of its title, lower-cased.

    The title is cut before its runs are lower-cased: some letters, such as a
    capital I with a dot, become a letter and a mark that would end the run.
    """
    found = F.regexp_extract_all(F.col("name"), F.lit(WORD_RUN_PATTERN), 0)
    runs = F.array_distinct(F.transform(found, F.lower))
    return track.select("track_id", F.explode(runs).alias("word"))


def word_matches(vocabulary: DataFrame, track: DataFrame) -> DataFrame:
    """Pairs of a vocabulary word and a track whose title holds it as a whole word.

    One row per word and track.  The join's build side is the vocabulary;
    adaptive execution broadcasts it when its measured size allows.
    """
    return (title_word_runs(track)
            .join(vocabulary.select(F.col("words_in_tracks").alias("word"), "words_counted"), "word")
            .select(F.col("word").alias("words_in_tracks"), "words_counted", "track_id"))
