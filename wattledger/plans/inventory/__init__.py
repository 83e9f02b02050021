"""The generator inventory: the latest reported data for every generator and plant."""
