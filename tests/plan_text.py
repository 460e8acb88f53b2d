import contextlib
import io


def plan_text(df) -> str:
    """The formatted physical plan of a DataFrame, as ``explain`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
