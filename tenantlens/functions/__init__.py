"""Column builders. Each returns a native Spark ``Column`` so that it runs inside
whole-stage code generation; none needs a Python UDF."""
