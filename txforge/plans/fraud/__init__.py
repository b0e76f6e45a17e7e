"""Reports on labelled fraud: class balance, exposure and network analysis."""
