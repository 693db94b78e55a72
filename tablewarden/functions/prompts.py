"""Instruction texts sent to the language model, built as Spark column expressions.

The two templates are the fixed texts of the governance job. ``{table}``,
``{answer}`` and ``{prompt}`` mark where the table name, the model's answer and
the original request are inserted; everything else is sent as written.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Comment-review request: asks whether a table's comment meets five criteria and
# for exactly SUFFICIENT or one replacement COMMENT ON TABLE statement.
COMMENT_PROMPT_TEMPLATE = """
        You are a data governance assistant for a Databricks workspace.

        Your task is to evaluate the existing comment for the table named {table}
        Use the table metadata, schema, column names, and any available sample data to determine whether the current comment is sufficient.
        Do not attempt to execute your recommendation or any data or metadata modifications.

        A table comment is considered SUFFICIENT only if it meets ALL of the following criteria:
        1. Clearly describes the business purpose of the table.
        2. Explains what type of data the table contains.
        3. Identifies the main entity or subject represented by the table.
        4. Provides context for how the table is typically used (analytics, reporting, ingestion stage, etc.).
        5. Is not empty, vague, or purely technical (e.g., "table for storing data", "generated table", etc.).

        If the comment meets all these criteria, respond with exactly:
        SUFFICIENT

        If the comment is missing, empty, or does not meet the criteria above, generate a concise but informative replacement comment based on the table schema and observed data.

        Your response must follow these strict rules:
        - Return ONLY a single SQL statement as plain text.
        - The SQL statement must add or update the table comment.
        - The SQL must be directly executable in a Databricks notebook.
        - Do not include explanations, markdown, formatting, or additional text.
        
        Example format:

        COMMENT ON TABLE {table} IS 'Clear business-oriented description of the table and its purpose.';
    """

# Score request: asks a judge model for one number from 0.0 to 1.0 (or -1.0)
# rating an answer against the original request.
SCORE_PROMPT_TEMPLATE = """
        You are a strict validation engine. Your ONLY task is to output a single numeric score.
        You are evaluating the correctness of another models output for Databricks table comment validation.

        Inputs:
        - Table name: {table}
        - Model output:
        "{answer}"
        - Expected rules:
        "{prompt}"

        You may consider:
        - Table schema
        - Metadata
        - Existing comment
        - Table properties
        - Sample data (if available)

        You must NOT modify anything or execute any commands.

        Evaluation criteria:
        - Correct format (must strictly follow required SQL or "SUFFICIENT" rule)
        - Logical correctness vs schema/data
        - Proper use of "SUFFICIENT"
        - Quality and specificity of description (no vague/generic wording)

        Scoring:
        Return a probability between 0.0 and 1.0:

        1.0 = fully correct  
        0.8-0.99 = mostly correct, minor issues  
        0.5-0.79 = partially correct  
        0.2-0.49 = mostly incorrect  
        0.0-0.19 = completely incorrect  

        If evaluation is not possible, return:
        -1.0

        CRITICAL OUTPUT RULES (MUST FOLLOW):
        - Output ONLY a single number
        - No words, no explanations, no justification
        - No Markdown
        - No code blocks
        - No labels
        - No extra characters
        - No whitespace before or after
        - Do NOT restate the score
        - Do NOT provide suggestions
        - Do NOT format the output

        Valid examples:
        0.93
        0.4
        1.0
        -1.0

        INVALID examples:
        "0.93"
        Score: 0.93
        0.93 ✅
        ```0.93```
        0.93 (valid)

        FINAL INSTRUCTION:
        Return ONLY the number.
    """


def fill_template(template: str, **values: Column) -> Column:
    """Concatenate the template's literal pieces with the given columns at their markers."""
    pieces: list[Column] = []
    rest = template
    while True:
        positions = [(rest.find("{" + k + "}"), k) for k in values if rest.find("{" + k + "}") >= 0]
        if not positions:
            pieces.append(F.lit(rest))
            break
        pos, key = min(positions)
        pieces.append(F.lit(rest[:pos]))
        pieces.append(values[key])
        rest = rest[pos + len(key) + 2 :]
    return F.concat(*pieces)


def comment_prompt(table: Column) -> Column:
    return fill_template(COMMENT_PROMPT_TEMPLATE, table=table)


def score_prompt(table: Column, answer: Column, prompt: Column) -> Column:
    """The judge request; a missing answer is written as the word None."""
    return fill_template(
        SCORE_PROMPT_TEMPLATE, table=table, answer=F.coalesce(answer, F.lit("None")), prompt=prompt
    )


def name_based_id(namespace: str, *parts: Column) -> Column:
    """A UUID-formatted id derived from ``namespace`` and the parts (same inputs, same id)."""
    h = F.md5(F.concat_ws("|", F.lit(namespace), *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )
