"""JSON wire shapes of the chat-completion service and request builders.

Each response shape lives in one constant so that a wrong guess about the service
is a one-line fix; raw bodies are always kept, so they can be parsed again.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def whole_json(text) -> Column:
    """``text`` as a variant for :func:`json_field`; null unless it is one JSON value and nothing else.

    The text is parsed inside brackets, because the parser ignores what follows a complete value.
    """
    v = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    one = F.try_variant_get(v, "$[0]", "variant").isNotNull() & F.try_variant_get(v, "$[1]", "variant").isNull()
    return F.when(one, v)


def json_field(value: Column, path: str, kind: str = "string") -> Column:
    """The field at ``path`` (as in ``.choices[0].finish_reason``); null if missing or of another type."""
    return F.try_variant_get(value, "$[0]" + path, kind)


MESSAGE_TYPE = "array<struct<role:string,content:string>>"

DEFAULT_TEMPERATURE = 0.7
DEFAULT_MAX_TOKENS = 128


def user_message(content) -> Column:
    """A one-element messages array holding a single user message."""
    content = F.col(content) if isinstance(content, str) else content
    return F.array(F.struct(F.lit("user").alias("role"), content.cast("string").alias("content")))


def chat_request_json(model, messages, temperature, max_tokens, stream) -> Column:
    """Compact request JSON with keys model, messages, temperature, max_tokens, then stream.

    ``stream`` is written as ``true`` only for a streamed request and is absent
    otherwise. Nulls inside messages are written as JSON null, which is why null
    fields are not dropped and the two shapes are built separately.
    """
    base = [
        model.alias("model"),
        messages.alias("messages"),
        temperature.cast("double").alias("temperature"),
        max_tokens.cast("bigint").alias("max_tokens"),
    ]
    opts = {"ignoreNullFields": "false"}
    buffered = F.to_json(F.struct(*base), opts)
    streamed = F.to_json(F.struct(*base, F.lit(True).alias("stream")), opts)
    return F.when(stream.eqNullSafe(F.lit(True)), streamed).otherwise(buffered)
