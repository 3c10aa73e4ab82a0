"""Column-building functions: they return Spark ``Column`` expressions that run
inside the JVM (whole-stage code generation), never per-row Python."""
