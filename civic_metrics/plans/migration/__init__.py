"""Migration of municipalities to the national population registry.

A municipality completes a trial phase (`presubentro`) and then migrates (`subentro`), supported by its software
vendor (`fornitore`). XML feeds report actual progress; the migration plan provides the estimates (`stima`).
"""
