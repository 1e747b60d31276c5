"""Analysis of modus operandi (MO) codes."""
