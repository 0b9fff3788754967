"""Format conversations of typed content parts as training text, with a loss mask and a list of attachments.

A visitor turns each text, image, audio or document part into its rendering and its number of tokens. Its
methods build column expressions, so the whole template runs as built-in functions::

    <turn role="user">What is this?<image/></turn>
    <turn role="assistant">A heron.</turn>

A text can't forge a marker: a ``<`` that could start one is followed by a backslash, which ``unescape`` removes.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    array_size,
    asc_nulls_last,
    ceil,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
    xxhash64,
)

from reqsieve.functions.text import null_to_empty
from reqsieve.llm.frames import sanitize_text
from reqsieve.llm.segments import SEGMENT_COLUMNS, TURNS_PER_SEGMENT, with_segments
from reqsieve.operators.frames import record

PART_TYPE = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
TURN_START = '<turn role="'
ROLE_END = '">'
TURN_END = "</turn>\n"
MARKERS_PER_TURN = 2
# The row number only keeps the pieces of fully repeated rows apart; their order can't change the text.
TURN_ORDER = ("turn", "role", "parts_hash", "row_no")
# A bracket before a marker's name, before a backslash, or so near a part's end that the next could finish a name.
ESCAPE_PATTERN = r"<(?=/?turn|image|audio|document|\\|/?[a-z]{0,7}\z)"


def escape(text: Column) -> Column:
    """The text with no marker left in it, even when other escaped texts stand next to it."""
    return regexp_replace(text, ESCAPE_PATTERN, r"<\\")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return replace(text, lit("<\\"), lit("<"))


def text_parts(text: Column | str) -> Column:
    """The ``parts`` of a turn that is plain text."""
    others = dict.fromkeys(("uri", "width", "height", "seconds", "pages"))
    return array(
        record({"type": "text", "text": null_to_empty(text)} | others).cast(PART_TYPE)
    )


def count_words(text: Column) -> Column:
    """The runs between white space, as a stand-in for a tokenizer's count."""
    return regexp_count(text, lit(r"\S+"))


class PartVisitor(ABC):
    """An operation with one method per type of part. A part of a null or unknown type is text."""

    def visit(self, part: Column) -> Column:
        """What the method for the part's type gives."""
        return (
            when(part["type"] == "image", self.visit_image(part))
            .when(part["type"] == "audio", self.visit_audio(part))
            .when(part["type"] == "document", self.visit_document(part))
            .otherwise(self.visit_text(part))
        )

    @abstractmethod
    def visit_text(self, part: Column) -> Column:
        """For a part with ``text``."""

    @abstractmethod
    def visit_image(self, part: Column) -> Column:
        """For a part with a ``uri``, and a ``width`` and ``height`` in pixels."""

    @abstractmethod
    def visit_audio(self, part: Column) -> Column:
        """For a part with a ``uri`` and a length in ``seconds``."""

    @abstractmethod
    def visit_document(self, part: Column) -> Column:
        """For a part with a ``uri`` and a number of ``pages``."""


@dataclass(frozen=True)
class PartFlattener(PartVisitor):
    """Gives a part's ``kind``, its ``rendered`` text, and for an attachment its ``uri`` and ``n_tokens``.

    A placeholder expands to a number of tokens per started tile, second or page. An attachment whose size is
    null, not positive or not finite counts as one of those.
    """

    tile_pixels: int = 512
    tokens_per_tile: int = 256
    tokens_per_second: int = 25
    tokens_per_page: int = 1_024

    def visit_text(self, part: Column) -> Column:
        return self.piece("text", escape(sanitize_text(part["text"])))

    def visit_image(self, part: Column) -> Column:
        tiles = self._started(part["width"] / self.tile_pixels) * self._started(
            part["height"] / self.tile_pixels
        )
        return self.piece(
            "image", "<image/>", part["uri"], tiles * self.tokens_per_tile
        )

    def visit_audio(self, part: Column) -> Column:
        return self.piece(
            "audio",
            "<audio/>",
            part["uri"],
            self._started(part["seconds"]) * self.tokens_per_second,
        )

    def visit_document(self, part: Column) -> Column:
        return self.piece(
            "document",
            "<document/>",
            part["uri"],
            self._started(part["pages"]) * self.tokens_per_page,
        )

    @staticmethod
    def piece(
        kind: str,
        rendered: Column | str,
        uri: Column | None = None,
        n_tokens: Column | int = 0,
    ) -> Column:
        """One stretch of the formatted text."""
        fields = {"kind": kind, "rendered": rendered, "uri": lit(uri).cast("string")}
        return record(fields | {"n_tokens": lit(n_tokens).cast("long")})

    @staticmethod
    def _started(amount: Column) -> Column:
        return when((amount > 0) & (amount < 1 << 31), ceil(amount)).otherwise(1)


@dataclass(frozen=True)
class ChatTemplate:
    """How parts are flattened, how the tokens of a text are counted, and whose texts are learnt.

    A conversation of more than ``turns_per_segment`` turns is stored in several rows, so that even an endless one
    is spread over tasks. They are stretches of one training text, which is the same wherever it is cut.
    """

    flattener: PartFlattener = PartFlattener()
    count_tokens: Callable[[Column], Column] = count_words
    learnt_roles: tuple[str, ...] = ("assistant",)
    turns_per_segment: int = TURNS_PER_SEGMENT


def _pieces(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """One row per part, or an empty one for a turn without parts, with all that ``TURN_ORDER`` needs."""
    flattener = template.flattener
    order = [asc_nulls_last(name) for name in TURN_ORDER[:-1]]
    flattened = when(
        array_size("parts") > 0, transform("parts", lambda part: flattener.visit(part))
    )
    own = (
        col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        "parts",
        xxhash64("parts").alias("parts_hash"),
    )
    numbered = with_segments(
        turns.select("conv_id", *own), order, template.turns_per_segment
    ).select(
        "*",
        monotonically_increasing_id().alias("row_no"),
        greatest(array_size("parts"), lit(1)).alias("n_pieces"),
        flattened.otherwise(array(flattener.piece("empty", ""))).alias("pieces"),
    )
    rows = numbered.select("*", posexplode("pieces").alias("piece_no", "piece"))
    rows = rows.select(*SEGMENT_COLUMNS, *TURN_ORDER, "n_pieces", "piece_no", "piece.*")
    text = when(col("kind") == "text", col("rendered")).otherwise("")
    return rows.withColumn("n_tokens", col("n_tokens") + template.count_tokens(text))


def _add_offsets_and_markers(pieces: DataFrame) -> DataFrame:
    """Add each piece's ``start`` and ``stop`` in its segment, and its text ``framed`` by its turn's markers.

    The markers are attached after the shuffle, which so carries little besides the texts.
    """
    opening = when(
        col("piece_no") == 0, concat(lit(TURN_START), url_encode("role"), lit(ROLE_END))
    )
    closing = when(col("piece_no") == col("n_pieces") - 1, TURN_END).otherwise("")
    framed = pieces.repartition(*SEGMENT_COLUMNS).withColumn(
        "framed", concat_ws("", opening, "rendered", closing)
    )
    so_far = Window.partitionBy(*SEGMENT_COLUMNS).orderBy(
        *map(asc_nulls_last, TURN_ORDER), "piece_no"
    )
    stop = F.sum(length("framed")).over(
        so_far.rowsBetween(Window.unboundedPreceding, 0)
    ) - length(closing)
    return framed.withColumn("stop", stop).withColumn(
        "start", col("stop") - length("rendered")
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """One row per ``conv_id`` and ``segment_no``, from rows of ``conv_id``, ``turn``, ``role`` and ``parts``.

    - ``formatted``: the turns in the template. In order, a conversation's ``n_segments`` are its whole text.
    - ``loss_spans``: ``start`` and ``stop``, in code points from 0, of each text part of a learnt role.
    - ``attachments``: ``kind``, ``uri``, ``start`` and ``n_tokens`` of each placeholder, in order.
    - ``n_turns``, and ``n_tokens`` with every placeholder expanded and each turn marker as one token.

    Every row is a turn, repeated ones too. Ties are ordered by role and then by a hash of the parts, and null
    turn numbers come last. A null role is empty, null parts are none, and null ids form one conversation.
    Other columns are neither read nor returned.
    """

    def in_order(wanted: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(wanted, struct("start", *fields))))

    kind = col("kind")
    n_turns = count_if(col("piece_no") == 0)
    segments = _add_offsets_and_markers(_pieces(turns, template)).groupBy(
        *SEGMENT_COLUMNS
    )
    return segments.agg(
        array_join(in_order(lit(True), "piece_no", "framed")["framed"], "").alias(
            "formatted"
        ),
        in_order(
            (kind == "text") & col("role").isin(*template.learnt_roles), "stop"
        ).alias("loss_spans"),
        in_order(~kind.isin("text", "empty"), "kind", "uri", "n_tokens").alias(
            "attachments"
        ),
        n_turns.alias("n_turns"),
        (F.sum("n_tokens") + MARKERS_PER_TURN * n_turns).alias("n_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """The ``role`` and unescaped ``text`` of each turn of a formatted text; placeholders stay in the text."""

    def parse(turn: Column) -> Column:
        opening = substring_index(turn, ROLE_END, 1)
        role = url_decode(substr(opening, lit(len(TURN_START) + 1)))
        return record(
            {
                "role": role,
                "text": unescape(substr(turn, length(opening) + len(ROLE_END) + 1)),
            }
        )

    return transform(array_remove(split(formatted, TURN_END), ""), parse)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The unescaped text under each span of the loss mask."""

    def under(span: Column) -> Column:
        return unescape(
            substr(formatted, span["start"] + 1, span["stop"] - span["start"])
        )

    return transform(loss_spans, under)
