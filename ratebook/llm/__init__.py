"""Operations for preparing language-model training text on Spark.

Every operator takes and returns DataFrames and works on whole texts. A text column may hold
nulls, empty strings and very long texts; each operator's docstring says what they give.
"""
