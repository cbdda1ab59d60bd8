SELECT sent_at, payload FROM published
