"""``DataFrame -> DataFrame`` building blocks. The same functions serve batch
and streaming inputs unless a docstring says otherwise."""
