"""Link the tool calls of chats to their results and write them as canonical JSON.

Calls meet their results in a hash join on conversation and call id.  A call may
follow another one whose result it uses; these links order the calls of a
conversation topologically.  Depths double by joining every call to its
ancestor's ancestor, so a chain of n calls takes about log2(n) joins and no
conversation is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stridelake.llm.storage import written

CALL = ["conv_id", "call_id"]
# JSON kinds that each parameter type of a tool schema accepts, as Spark names the types of parsed values.
KINDS = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN",
         "object": "OBJECT.*", "array": "ARRAY.*"}


def call_depths(calls: DataFrame) -> DataFrame:
    """Add ``depth``: how many calls precede each one along ``follows``; null on a cycle.

    A call that follows an unknown id starts a chain.  ``calls`` has each key once.
    """
    known = calls.select(F.col("conv_id"), F.col("call_id").alias("follows"), F.lit(1).alias("known"))
    state = written(calls.select(*CALL, "follows").join(known, ["conv_id", "follows"], "left")
                    .select(*CALL, F.when(F.col("known") == 1, F.col("follows")).alias("up"),
                            F.coalesce("known", F.lit(0)).cast("bigint").alias("depth")), "depths")
    pending, total = state.where("up is not null").count(), state.count()
    reach = 1
    while pending and reach <= total:
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        state = written(state.join(above, ["conv_id", "up"], "left").select(
            *CALL, F.col("next").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "depths")
        pending = state.where("up is not null").count()
        reach *= 2
    return calls.join(state.select(*CALL, F.when(F.col("up").isNull(), F.col("depth")).alias("depth")), CALL, "left")


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a map of parsed arguments under a list of (name, type, required) parameters."""
    accepted = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])

    def wrong(p: Column) -> Column:
        value = F.try_element_at(arguments, p["name"])
        return (F.when(value.isNull(), F.when(p["required"], F.concat(F.lit("missing "), p["name"])))
                .when(~F.regexp_like(F.schema_of_variant(value), F.concat(F.lit("^("), accepted[p["type"]], F.lit(")$"))),
                      F.concat(F.lit("not "), p["type"], F.lit(": "), p["name"])))

    unknown = F.transform(F.array_except(F.map_keys(arguments), F.transform(parameters, lambda p: p["name"])),
                          lambda name: F.concat(F.lit("unknown "), name))
    return F.array_sort(F.concat(F.filter(F.transform(parameters, wrong), lambda e: e.isNotNull()), unknown))


def paired_events(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Calls and results, exact copies counted in ``copies``, numbered so that those with equal ``block`` and ``place`` belong together.

    A block is a run of calls of one id and the results up to its next call; results before the first call count to its
    block.  ``nth`` numbers the calls of an id.
    """
    events = (calls.withColumn("content", F.lit(None).cast("string")).withColumn("answer", F.lit(0))
              .unionByName(results.withColumn("answer", F.lit(1)), allowMissingColumns=True))
    events = events.groupBy(*events.columns).agg(F.count("*").alias("copies"))
    by_turn = Window.partitionBy(*CALL).orderBy("turn", "answer", "tool", "arguments", "follows", "content")
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    again = (F.col("answer") == 0) & (F.col("before") == 1) & (F.col("nth") > 1)
    return (events.withColumn("nth", F.sum(1 - F.col("answer")).over(so_far)).withColumn("before", F.lag("answer").over(by_turn))
            .withColumn("block", F.sum(F.when(again, 1).otherwise(0)).over(so_far)).drop("before")
            .withColumn("place", F.row_number().over(Window.partitionBy(*CALL, "block", "answer").orderBy("nth", "turn", "content"))))


def followed_calls(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``follows`` with ids made unique by ``nth``.

    A repeated id in ``follows`` means its latest call of an earlier turn, or its first call if there is none.
    """
    key = F.struct("call_id", "nth")
    none = F.lit(None).cast("struct<call_id:string,nth:bigint>")
    known = calls.select("conv_id", F.col("call_id").alias("id"), "turn", F.lit(1).alias("target"), key.alias("up"), none.alias("call"))
    asking = calls.where("follows is not null").select("conv_id", F.col("follows").alias("id"), "turn", F.lit(0).alias("target"),
                                                       none.alias("up"), key.alias("call"))
    ids = Window.partitionBy("conv_id", "id").orderBy("turn", "target", "up.nth")
    latest = F.last("up", True).over(ids.rowsBetween(Window.unboundedPreceding, 0))
    first = F.first("up", True).over(ids.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    links = known.union(asking).withColumn("follows", F.coalesce(latest, first)).where("target = 0")
    return (links.select("conv_id", F.col("call").alias("call_id"), "follows")
            .union(calls.where("follows is null").select("conv_id", key.alias("call_id"), none.alias("follows"))))


def linked_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Every call with its result, in topological order within a conversation, and every result without a call.

    * ``calls``: ``conv_id``, ``call_id``, ``turn``, ``tool``, ``arguments`` (JSON text), ``follows`` (a call id or null)
    * ``results``: ``conv_id``, ``call_id``, ``turn``, ``content``
    * ``tools``: ``tool``, ``parameters`` as an array of (``name``, ``type``, ``required``); one row per tool

    Calls that repeat an id are paired with its results in the order of turns, and all but the first are marked.  Exact
    copies of a call share its result; those of a result count once where it has a call.  Calls without a conversation
    or an id cannot be linked and have no depth; nor have results without a call.  ``errors`` lists what keeps a call from being valid; ``message`` is the
    call and its result as JSON with sorted keys and no blanks.  Rows are sorted by conversation, depth and turn.
    """
    keyed = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    fields = ("tool", "arguments", "follows")
    calls, results = calls.select(*CALL, "turn", *fields), results.select(*CALL, "turn", "content")
    events = written(paired_events(calls.where(keyed), results.where(keyed)), "calls")
    asked = events.where("answer = 0")
    depths = call_depths(followed_calls(asked)).select("conv_id", "call_id.*", "depth")
    ordered = asked.join(depths, [*CALL, "nth"], "left").select(
        *CALL, "block", "place", "turn", *fields, "nth", "depth", "copies", F.lit(True).alias("asked"))
    answers = events.where("answer = 1").select(*CALL, "block", "place", F.col("turn").alias("result_turn"), F.col("content").alias("result"),
                                                F.col("copies").alias("result_copies"), F.lit(True).alias("answered"))
    pairs = (ordered.join(answers, [*CALL, "block", "place"], "full")
             .withColumn("turn", F.when(F.col("asked"), F.col("turn")).otherwise(F.col("result_turn")))
             .withColumn("copies", F.coalesce("copies", "result_copies"))
             .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))))
    loose = (calls.where(~keyed).withColumn("asked", F.lit(True))
             .unionByName(results.where(~keyed).withColumnRenamed("content", "result").withColumn("answered", F.lit(True)), True))
    linked = (pairs.unionByName(loose, True).join(tools, "tool", "left")
              .withColumn("parsed", F.from_json("arguments", "map<string,variant>")))
    broken = F.try_parse_json("arguments").isNull() | F.col("parsed").isNull()
    errors = F.array_compact(F.concat(
        F.array(F.when(F.col("answered").isNull(), F.lit("no result")),
                F.when(F.col("nth") > 1, F.lit("repeated id")),
                F.when(F.col("depth").isNull(), F.lit("no place in the order")),
                F.when(F.col("parameters").isNull(), F.lit("unknown tool")),
                F.when(broken, F.lit("arguments are not a JSON object"))),
        F.when(~broken & F.col("parameters").isNotNull(), argument_errors(F.col("parsed"), F.col("parameters")))
        .otherwise(F.array().cast("array<string>"))))
    message = F.to_json(F.struct(F.when(~broken, F.try_parse_json("arguments")).alias("arguments"), F.col("call_id").alias("id"),
                                 F.col("result"), F.col("tool")), {"ignoreNullFields": "false"})
    errors = F.when(F.col("asked"), errors).otherwise(F.array(F.lit("no call")))
    return (linked.select("conv_id", "depth", "turn", "call_id", "tool", errors.alias("errors"), message.alias("message"))
            .orderBy("conv_id", "depth", "turn", "call_id"))
