"""Jobs that process member files (`id,name,age,friends`) and the people JSON feed."""
