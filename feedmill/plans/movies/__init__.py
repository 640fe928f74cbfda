"""Jobs for rating files (`user movie stars timestamp`) and title files (`id|title|date|genres`)."""
