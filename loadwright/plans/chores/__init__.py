"""Single-step jobs that apply one operator to an input table.

They cover common tasks and serve as minimal usage examples for each operator.
"""
